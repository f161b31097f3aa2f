"""Source mixes against a step-by-step share-out, packed sequences against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm.mixing import mix_sources
from holdfast.llm.packing import ChunkedEncoder, _improve, best_fit, local_search, pack_documents


def shared_targets(sizes, weights, most=3):
    """Targets by sharing the excess again and again, as the description says."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[n] for n in open_)
        for n in open_:
            target[n] += left * weight[n] / total
        left = sum(max(0.0, target[n] - most * sizes[n]) for n in open_)
        open_ = {n for n in open_ if target[n] < most * sizes[n]}
        target = {n: min(t, most * sizes[n]) for n, t in target.items()}
    return target


def test_mix_meets_each_budget(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.choice([0, 3, 50, 400]))),
             rng.choice(["b"] * 30 + ["a", "C", None, "é", "z"]), 1) for i in range(600)]
    rows += [(600, None, "a", 1), (601, "", "empty", 1), (None, "x y", "a", 1), (5, "x\u00a0y z\x0b\x1c a", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = shared_targets(sizes, (5, 2, 1))
    assert len(found) == len(rows)
    assert 4 in {r.size for r in found if r.id == 5}  # only ASCII white space separates words
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source], rel=1e-9)
        assert abs(taken[r.source] - r.target) <= 0.5
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    only = mix_sources(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).collect()
    assert [(r.size, r.target, r.taken) for r in only] == [(0, 0.0, 0)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = ["", None, "a", " a", "a ", "a  b", "one two, three\nfour  five", "tab\t next", "x  y", "it's 1 2  3 don't !!",
         "<|endoftext|> in a text<|endoftext|>", "é ü 漢字 😀 😀x", "word " * 3000, "long" * 4000, "\n\n a\n b", " "]


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    whole, chunked = Tokenizer.from_file(tokenizer), ChunkedEncoder(tokenizer)
    for text in [t or "" for t in TEXTS] * 2:
        assert np.frombuffer(chunked(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_hold_every_token_once(spark, tokenizer):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(["the", "of", "Xyzzy", "42"]) for _ in range(rng.randint(1, 2500))) for _ in range(150)]
    rows = [(i if i != 3 else None, t, 7) for i, t in enumerate(texts)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3), tokenizer).collect()
    encode = Tokenizer.from_file(tokenizer)
    total = 0
    for key, text, _ in rows:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in found if r.id == key), key=lambda r: r.piece)
        total += len(ids)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and len(pieces) == -(-len(ids) // 2048)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)]).tolist()[:-1]
        assert all(r.length == 2048 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    halves = sum(r.length > 1024 for r in found)  # no two of these fit together
    assert len(sequences) <= max(halves, -(-total // 2048)) + 3


def test_nothing_to_pack(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_local_search_empties_bins():
    lengths = [6, 6, 4, 4, 5, 5, 3, 3, 2, 2]
    bins = [[0, 6], [1, 7], [2, 4], [3, 5], [8], [9]]  # 40 in six bins of 10
    better = local_search([list(b) for b in bins], lengths, 10)
    assert len(better) == 4 and sorted(p for b in better for p in b) == list(range(10))
    rng = random.Random(4)
    lengths = [rng.randint(1, 900) for _ in range(3000)]
    packed = local_search(best_fit(lengths, 2048), lengths, 2048)
    assert sorted(p for b in packed for p in b) == list(range(3000))
    assert all(sum(lengths[p] for p in b) <= 2048 for b in packed)
    assert len(packed) <= -(-sum(lengths) // 2048) + 1


def test_local_search_takes_in_all_underfull_bins():
    rng = random.Random(1)
    lengths = [rng.randint(600, 750) for _ in range(2000)]  # three fit only if long ones go with short ones
    packed = local_search(best_fit(lengths, 2048), lengths, 2048)
    assert sorted(p for b in packed for p in b) == list(range(2000))
    assert all(sum(lengths[p] for p in b) <= 2048 for b in packed)
    assert len(packed) <= 2000 / 3 + 4


def test_two_pieces_replace_one_in_bins_of_many():
    source, target, lengths = list(range(40)), [40, 41], [3] * 40 + [5, 117]
    assert _improve(source, target, lengths, 1)  # two threes in place of the five
    assert [sum(lengths[p] for p in b) for b in (source, target)] == [119, 123]
    assert sorted(source + target) == list(range(42))
