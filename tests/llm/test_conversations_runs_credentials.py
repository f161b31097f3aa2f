"""Conversation repair, periodic runs and linked credentials against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import pickle
import random
from functools import cache

from pyspark import cloudpickle

from holdfast.llm import conversations
from holdfast.llm.conversations import NOTHING, pieces, repair_conversations, repair_report, tables, traced
from holdfast.llm.credentials import find_credentials
from holdfast.llm.packing import _cut, encoder_of
from holdfast.llm.periodic_runs import find_runs, periodic_runs, run_summary


def cheapest_edits(kinds: tuple[int, ...]) -> tuple[int, str]:
    """Least cost and first edits of all, trying every edit of every turn."""
    allowed = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    @cache
    def best(i: int, state: int, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(kinds) and state in (0, 3) else []

        def add(cost: int, edit: str, rest: tuple[int, str]) -> None:
            options.append((cost + rest[0], edit + rest[1]))

        if i < len(kinds):
            add(2, "D", best(i + 1, state, 0))
            if kinds[i] < 8:
                extra, role = 5 * (kinds[i] > 3), "sua?"[kinds[i] % 4]
                for to in allowed[state]:
                    if to == role:
                        add(extra, "K", best(i + 1, allowed[state][to], 0))
                    if to != "s":
                        add(extra + 1, "R", best(i + 1, allowed[state][to], 0))
        if inserted < 3:
            for to in set(allowed[state]) - {"s"}:
                add(5, "I", best(i, allowed[state][to], inserted + 1))
        return min(options, default=(10 ** 6, ""))

    return best(0, 0, 0)


def test_block_tables_give_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        kinds = bytes(rng.choice([0, 1, 2, 1, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(0, 13)))
        vector, behind = 0, []
        for piece in reversed(pieces(kinds)):
            behind.append((piece, vector))
            vector = tables().before(piece, vector)
        state, edits = NOTHING, ""
        for piece, vector in reversed(behind):
            more, state = traced(state, piece, vector)
            edits += more
        assert edits + conversations.ending(state) == cheapest_edits(tuple(kinds))[1]


def test_repaired_conversations(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."),  # in order, one number missing
             (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "user", " \n"), (2, 3, "assistant", "Because"),
             (3, None, "assistant", "Yes."), (3, None, None, "No."), (4, 5, "user", None),
             (None, 0, "user", "A?"), (None, 1, "tool", "B.")]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, conv string")
    edits = repair_conversations(df)
    found = {r.conv: r for r in repair_report(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found["1"])[1:] == (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Why?\nassistant:So."))
    assert tuple(found["2"])[1:] == (0, 1, 1, 1, 2, 8, "DDDD", digest(""))
    assert (found["3"].gaps, found["3"].audit, found["3"].cost) == (0, "RK", 1)
    assert tuple(found["4"])[1:] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert found[None].audit == "KR" and found[None].repaired_sha256 == digest("user:A?\nassistant:B.")
    assert repair_report(repair_conversations(df.limit(0))).count() == 0


def test_a_long_conversation_is_repaired_in_chunks(spark):
    rng = random.Random(2)
    turns = [(7, n, rng.choice(["user", "assistant"]), f"Text {n}" + "." * (rng.random() < 0.9)) for n in range(10_000)]
    found = repair_report(repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    costs = {0: 0, 1: None, 2: None, 3: None}  # least cost to each state, turn by turn
    for _, _, role, text in turns:
        extra, after = 5 * (not text.endswith(".")), {s: None if c is None else c + 2 for s, c in costs.items()}
        opened = [c for c in (costs[0], costs[3]) if c is not None]
        moves = [(2, min(opened, default=None), "user"), (3, costs[2], "assistant")]
        for to, cost, wanted in moves:
            if cost is not None:
                step = cost + extra + (role != wanted)
                after[to] = step if after[to] is None else min(after[to], step)
        for to, origins in ((3, [2]), (2, [0, 3])):
            for origin in origins:
                if after[origin] is not None:
                    after[to] = min(after[to] if after[to] is not None else 10 ** 9, after[origin] + 5)
        costs = after
    assert [r.cost for r in found] == [min(costs[0], costs[3])]
    assert len(found[0].audit) >= 10_000


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def test_runs_against_trial_of_all_periods():
    rng = random.Random(3)
    for _ in range(80):
        texts = []
        for _ in range(rng.randint(1, 8)):
            letters, size, words = rng.choice([1, 2, 3, 8]), rng.choice([0, 5, 40, 150, 400]), []
            while len(words) < size:
                words += [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 20))] * rng.choice([1, 1, 2, 3, 4, 9])
                words += texts[-1][:60] if texts and rng.random() < 0.2 else []
            texts.append(words)
        assert list(find_runs(texts)) == [runs_by_trial(t) for t in texts]


def test_periodic_runs_of_odd_texts(spark):
    rows = [(1, "so " * 30 + "end"), (2, None), (3, " \t"), (4, "a b " * 12), (4, "a b " * 11), (None, "x " * 50_000)]
    found = periodic_runs(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, id int"))
    by_text = sorted((r.id or 0, len(r.runs), r.collapsed) for r in found.collect())
    assert by_text == [(0, 1, "x"), (1, 1, "so end"), (2, 0, ""), (3, 0, ""), (4, 0, "a b " * 10 + "a b"), (4, 1, "a b")]
    first = run_summary(found).where("id = 1").first()
    assert tuple(first)[1:6] == (1, 0, 30, 1, 30_000)
    assert first.runs_sha256 == hashlib.sha256(b"0,30,1\n").hexdigest()
    assert run_summary(found).where("id = 2").first().start is None
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_credentials_and_their_parts(spark):
    mixed = "aB3" * 14  # all credentials here are made up for the test
    cases = [("api_key=token:abcdef x", []), ('é😀 token=abc password: "hunter22"', ["assign:13:32"]),
             (f"client_id: svc-7 {mixed}", ["identifier:0:16", "secret:17:59"]), (mixed, []),
             (f"{mixed} {'x ' * 150}AKIA{'B' * 16}", ["access:343:363"]), ("https://a.b/c", []),
             ("https://a.b/c PassWord=abcdefg", ["endpoint:0:13", "assign:14:30"]), (None, []), ("", []),
             (f"token={mixed} AKIA{'7' * 16}", ["assign:0:48", "access:49:69"]),
             ("0" * 23 + "g" + "0" * 24, ["hex:24:48"]), ("0" * 23 + "g" + "0" * 24, ["hex:24:48"]),
             ("token=abcdef " * 3000, [f"assign:{13 * n}:{13 * n + 12}" for n in range(3000)])]
    docs = spark.createDataFrame([(n // 2, text, "x") for n, (text, _) in enumerate(cases)], "doc_id long, text string, id string")
    found = sorted((r.id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans]) for r in find_credentials(docs).collect())
    assert found == sorted((n // 2, [s for s in spans]) for n, (_, spans) in enumerate(cases))
    assert find_credentials(docs.limit(0)).count() == 0


def test_tasks_share_the_tokenizer_of_their_worker():
    cut = pickle.loads(cloudpickle.dumps(_cut("a file", 0, 8)))
    assert cut.__globals__["encoder_of"] is encoder_of
