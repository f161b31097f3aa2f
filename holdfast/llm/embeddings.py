"""Near-duplicate vectors through a pivot-permutation index.

A fixed set of random reference directions (pivots) describes every vector by
its nearest pivots in order. Vectors at a small angle see nearly the same
pivots first, so each pivot keeps an inverted list of the vectors that have it
among their ``nearest`` ones, and two vectors are candidates when they share at
least ``shared`` of them. Candidates are verified by their cosine in double
precision. A pair is counted only in the list of the first pivot it shares.

Equal vectors of one label are indexed once, with their number, so thousands of
copies cost no more than one vector. Lists are split into blocks of bounded size and each pair of blocks is one
group, so a hot list is spread over many tasks. A group returns one row per
vector with the number of its links and one spanning link, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import checkpointed, connected_components
from holdfast.llm.near_duplicates import spanning_links

PIVOTS = 64     # one bit each in a 64-bit mask
BLOCK = 2048    # vectors on each side of a block comparison


def pivot_directions(width: int) -> np.ndarray:
    """``PIVOTS`` unit vectors of ``width`` components, the same on every machine."""
    drawn = np.random.default_rng(width).standard_normal((PIVOTS, width))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def unit(vector: object) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None where it has no direction."""
    if vector is None or len(vector) == 0:
        return None
    values = np.asarray(vector, np.float64)
    top = np.abs(values).max()
    if not np.isfinite(top) or top == 0:
        return None
    values = values / top  # squares neither overflow nor vanish
    return values / np.linalg.norm(values)


def nearest_pivots(vectors: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each unit vector, nearest first."""
    cosines = vectors @ pivot_directions(vectors.shape[1]).T
    return np.argsort(-cosines, axis=1, kind="stable")[:, :nearest]


def _describe(nearest: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(vector=[unit(v) for v in batch["vector"]])
            yield batch[batch["vector"].isna()].assign(width=0, pivots=None, mask=0, digest=None)
            usable = batch.dropna(subset=["vector"])
            for width, part in usable.groupby(usable["vector"].map(len)):
                order = nearest_pivots(np.stack(part["vector"].to_list()), nearest)
                mask = (np.uint64(1) << order.astype(np.uint64)).sum(axis=1, dtype=np.uint64)
                yield part.assign(width=width, pivots=list(order.astype(np.int32)), mask=mask.view(np.int64),
                                  digest=[hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in part["vector"]])

    return describe


def _compare(cosine: float, shared: int):
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pivot, i, j = key[2:]
        group = group.sort_values("id", kind="stable")
        ids, side = group["id"].to_numpy(), group["own"].to_numpy()
        vectors = np.stack(group["vector"].to_list())
        masks = group["mask"].to_numpy().view(np.uint64)
        both = masks[:, None] & masks[None, :]
        # Shared pivots below this one mean that another list counts the pair.
        here = (both & np.uint64(2 ** int(pivot) - 1)) == 0
        linked = here & (np.bitwise_count(both) >= shared) & (vectors @ vectors.T >= cosine)
        if i != j:
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        first = spanning_links(linked)
        links = linked @ group["copies"].to_numpy()
        return pd.DataFrame({"id": ids, "links": links, "first": ids[first]}) \
            .query("links > 0")

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98, nearest: int = 6,
                           shared: int = 2) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors link when their labels are equal and not NULL and their cosine
    reaches ``cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable, ``kept`` marks that vector.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    link with nothing, as do vectors of different length. Rows with a NULL id
    get a NULL component and are kept. Rows that repeat an id must not differ;
    each counts as a vector of its own. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    complete = F.coalesce(F.expr("id IS NOT NULL AND label IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"), F.lit(False))
    described = checkpointed(rows.where(complete).mapInPandas(
        _describe(nearest),
        "id long, label string, vector array<double>, width int, pivots array<int>, mask long, digest binary"))
    same = ["label", "width", "digest"]
    distinct = checkpointed(described.where("digest IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"),
        *[F.any_value(c).alias(c) for c in ("vector", "pivots", "mask")]))
    lists = distinct.drop("digest").withColumn("pivot", F.explode("pivots")).drop("pivots")
    key = ["label", "width", "pivot"]
    blocks = lists.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (lists.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("id", "mask"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.greatest("own", "other")).withColumn("j", F.least("own", "other")))
    found = checkpointed(dealt.groupBy(*key, "i", "j").applyInPandas(
        _compare(cosine, shared), "id long, links long, first long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = (distinct.select(*same, "id", "copies").join(counts, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = described.select("id", *same).join(classes, same, "left").select("id", "n_links", "component_id")
    alone = rows.where(~complete).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return linked.unionAll(alone).select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
