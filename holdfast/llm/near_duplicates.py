"""Near-duplicate documents by word shingles: sketches, banding, exact verification.

A document's set is its distinct runs of ``shingle_words`` words. Documents
link when the Jaccard similarity of their whole sets reaches the threshold.

1. One pass over the texts makes a sketch of each set by *fast similarity
   sketching*: in each round every shingle is hashed to one bin of the sketch
   and leaves its (round, hash) value there if it is the smallest; rounds go on
   until every bin is filled, and from round ``BINS`` on a round fills one bin
   with certainty. So short sets fill their sketch too, and the share of equal
   bins concentrates around the similarity as for independent hashes.
2. Documents with equal sets collapse to the one with the smallest id.
3. The sketch is cut into bands; documents that share a band are candidates.
   Each candidate is first compared with the smallest id of its bucket. Only
   buckets that still hold several groups after that are compared in full, in
   blocks of bounded size which return spanning links instead of pairs.

A pair at the threshold shares no band with a probability of about
``(1 - threshold ** 5) ** 32``: 7e-9 at 0.85, 3e-6 at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import checkpointed, connected_components

BANDS, BAND_BINS = 32, 5
BINS = BANDS * BAND_BINS
BLOCK = 512                # documents on each side of a block comparison
HASHED_AT_ONCE = 1 << 20   # shingles held in memory by one sketching step

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads each value over all bits."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) % 2 ** 64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(words_each, len(words))
    total = hashes[:len(words) - run + 1].copy()
    for i in range(1, run):
        total = mix(total * _ODD) + hashes[i:len(words) - run + 1 + i]
    return np.unique(mix(total, run))


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Fast similarity sketches of non-empty sets, one row of ``BINS`` values each."""
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    empty = np.uint64(2 ** 64 - 1)
    bins = np.full(len(sets) * BINS, empty, np.uint64)
    for turn in range(2 * BINS):
        hashed = mix(values, turn + 1)
        column = (hashed >> np.uint64(40)) % np.uint64(BINS) if turn < BINS else turn - BINS
        value = (np.uint64(turn) << np.uint64(40)) | (hashed & np.uint64(2 ** 40 - 1))
        np.minimum.at(bins, owner * BINS + np.asarray(column, np.int64), value)
        unfilled = (bins.reshape(-1, BINS) == empty).any(axis=1)
        if not unfilled.any():
            break
        more = unfilled[owner]
        values, owner = values[more], owner[more]
    return bins.reshape(-1, BINS)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each sketch; bands never share keys."""
    parts = sketches.reshape(-1, BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones(len(parts), np.uint64)[:, None]
    for i in range(BAND_BINS):
        keys = mix(keys * _ODD + parts[:, :, i], i)
    return keys


def _describe(words_each: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest_a", pa.int64()),
                        ("digest_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        digests = np.zeros((2, len(sets)), np.uint64)
        if full:
            keys = band_keys(sketch([sets[i] for i in full])).view(np.int64)
            for i, row in zip(full, keys):
                bands[i] = row
                digests[:, i] = mix(sets[i], 1001).sum(), mix(sets[i], 1002).sum()
        a, b = digests.view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(a), pa.array(b), pa.array(bands, schema.field("bands").type)], schema=schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                sets.append(shingle_set(text.as_py(), words_each))
                held += len(sets[-1])
                if held >= HASHED_AT_ONCE:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(ids, sets)

    return describe


def _whole_sets(words_each: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), words_each).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(sets, schema.field("shingles").type)],
                    schema=schema)

    return whole_sets


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of one block with each other."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[rows[lo:hi], column[lo:hi] - start] = 1
        total += present @ present.T
    return total


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1)
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _compare_blocks(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        ids, sets = group["id"].to_numpy(), list(group["shingles"])
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets).astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        first = spanning_links(100 * common >= percent * union)
        found = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[found], "b": ids[first[found]]})

    return compare


def _remaining_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket, i, j, id``: blocks to compare where a bucket still holds several groups.

    In a bucket, members of the group of its smallest id need no comparison
    with each other: only the others are compared with everything.
    """
    placed = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    buckets = (placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min_by("component", "id").alias("main"),
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .where("n > 2 AND low <> high")
        .groupBy("who", "n").agg(F.min_by(F.struct("bucket", "main"), "bucket").alias("one"))
        .select("one.*", "n"))
    rows = placed.join(buckets, "bucket").withColumn("outer", F.col("component") != F.col("main"))
    # The two kinds of rows are dealt to separate blocks: 0, 1, ... for the others, -1, -2, ... for the main group.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    against = F.when(F.col("outer"), F.sequence(-blocks, blocks - 1)).otherwise(
        F.sequence(F.lit(0), blocks - 1))
    return (rows.withColumn("own", F.when(F.col("outer"), own).otherwise(-own - 1))
            .withColumn("other", F.explode(against))
            .select("bucket", F.greatest("own", "other").alias("i"),
                    F.least("own", "other").alias("j"), "id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` over their
    whole shingle sets. ``component_id`` is the smallest id reachable by
    links, ``kept`` marks that document.

    A NULL or wordless text has no shingles and links with nothing. Rows with
    a NULL id are returned with a NULL component and kept. Rows that repeat an
    id are one document. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = checkpointed(texts.mapInArrow(
        _describe(shingle_words),
        "id long, n_shingles long, digest_a long, digest_b long, bands array<long>"))
    sets = ["n_shingles", "digest_a", "digest_b"]
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    same = filled.groupBy(*sets).agg(F.min("id").alias("first"))
    first = (filled.join(same, sets).where("id = first").select("id", "bands")
             .dropDuplicates(["id"]))
    members = first.select("id", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = checkpointed(members.join(leaders.select("bucket", "leader"), "bucket"))
    pairs = members.where("id <> leader").select("leader", "id").distinct()
    wanted = members.select("id").distinct()
    whole = checkpointed(texts.join(wanted, "id", "left_semi")
                         .mapInArrow(_whole_sets(shingle_words), "id long, shingles array<long>"))
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - common
    links = checkpointed(
        pairs.join(whole.alias("x"), F.col("leader") == F.col("x.id"))
        .join(whole.alias("y"), pairs["id"] == F.col("y.id"))
        .where(100 * common >= percent * union).select(F.col("leader").alias("a"), F.col("y.id").alias("b")))
    groups = connected_components(links)
    blocks = checkpointed(_remaining_blocks(members.select("bucket", "id"), groups))
    if not blocks.isEmpty():
        more = (blocks.join(whole, "id").groupBy("bucket", "i", "j")
                .applyInPandas(_compare_blocks(percent), "a long, b long"))
        groups = connected_components(links.unionAll(more))
    same = (same.join(groups, F.col("first") == F.col("node"), "left")
            .select(*sets, F.coalesce("component", "first").alias("component_id")))
    out = described.drop("bands").join(same, sets, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
