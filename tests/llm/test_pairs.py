"""Near duplicates of texts and vectors against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from holdfast.llm.components import connected_components
from holdfast.llm.embeddings import near_duplicate_vectors, unit
from holdfast.llm.near_duplicates import near_duplicates, sketch


def smallest_reachable(nodes, links):
    """Component of each node: the smallest node reachable over ``links``."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)]
    links += [(200, 201), (201, 202), (202, 200), (300, 300), (None, 5), (400, 70), (70, 401)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    known = [(a, b) for a, b in links if a is not None]
    expected = smallest_reachable({n for link in known for n in link} - {300}, [x for x in known if x != (300, 300)])
    assert {r.node: r.component for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def word_sets(text, run):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + run]) for i in range(max(1, len(words) - run + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: 40 edited copies of one text, chains of edits, equal texts, shared passages, odd rows."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    base = [word() for _ in range(120)]
    out = []
    for _ in range(40):
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 6)):
            copy[at] = word()
        out.append(" ".join(copy))
    for _ in range(12):  # each step edits the one before it
        base = [w if rng.random() > 0.02 else word() for w in base]
        out.append("  ".join(base))
    passage = " ".join(word() for _ in range(30))
    out += [f"{passage} {' '.join(word() for _ in range(40))}" for _ in range(20)]
    out += ["one two", "ONE\ttwo", "one", "", None, "   \n", "É é", "é é", out[0], out[0].upper()]
    out += [" ".join(word() for _ in range(30_000))]
    return out


@pytest.mark.parametrize("run, percent", [(3, 85), (5, 80)])
def test_near_duplicate_texts_match_brute_force(spark, texts, run, percent):
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    sets = {i: word_sets(t, run) for i, t, _ in rows}
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    expected = smallest_reachable(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string").repartition(5)
    found = near_duplicates(docs, shingle_words=run, percent=percent).collect()
    assert {r.id: r.component_id for r in found} == expected
    assert {r.id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.id == r.component_id) for r in found) and len(found) == len(rows)


def test_near_duplicate_texts_with_odd_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id, r.kept) for r in found if r.id) == [(4, 4, True), (4, 4, True), (9, 4, False)]
    assert [(r.component_id, r.kept) for r in found if r.id is None] == [(None, True)] * 2
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(5)
    drawn = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    a, b = np.sort(drawn[:2000]), np.sort(drawn[500:2500])  # 1500 of 2500 are common
    one, other, single = sketch([a, b, drawn[:1]])
    assert abs((one == other).mean() - 0.6) < 0.15
    assert (single != 2 ** 64 - 1).all()


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centre = rng.standard_normal(32)
    rows = [[i, (centre + rng.standard_normal(32) * 0.13).tolist(), i % 2] for i in range(300)]
    rows += [[400 + i, rng.standard_normal(32).tolist(), 0] for i in range(300)]
    rows += [[800, [0.0] * 32, 0], [801, None, 0], [802, [float("nan")] + [1.0] * 31, 0], [803, [None] + [1.0] * 31, 0],
             [804, (centre * 1e200).tolist(), 0], [805, (centre * 1e-200).tolist(), 0], [806, centre.tolist(), None],
             [807, [], 0], [808, [1.0, 2.0], 0], [809, [2.0, 4.0], 0], [810, [float("inf")] + [1.0] * 31, 0]]
    rows += [[900 + i, rows[3 + i % 2][1], i % 2] for i in range(100)]  # copies of a linked vector, under both labels
    rows += [[1000 + i, [float(i % 3 == 0)] + [1.0] * 5, 1] for i in range(9)]
    units = {i: unit(v if v is None or None not in v else None) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in itertools.combinations(units, 2)
             if labels[a] == labels[b] is not None and units[a] is not None and units[b] is not None
             and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    linked = sum(r.n_links for r in found)
    assert len(found) == len(rows)
    assert 0.99 * 2 * len(links) <= linked <= 2 * len(links)
    assert {r.n_links for r in found if r.id >= 1000} == {2, 5}  # three and six equal ones
    expected = smallest_reachable(units, links)
    assert sum({r.id: r.component_id for r in found}[i] != c for i, c in expected.items()) <= 3
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
