"""Mixing sources to target weights by exact token budgets.

Each source gets a target in words. Its documents are put in a random order
that a hash of their id fixes, running totals of their sizes are taken over a
range-sorted table (so a source that holds a third of all rows is spread over
many tasks), and the source is cut at its budget. A budget above the source's
size repeats the source for whole epochs first. The document at the cut is
taken in part, so each source meets its budget to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.ranking import row_numbers, running_sums
from holdfast.llm.components import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` for one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, weigh ``weights`` in turn. Targets
    share the total size by weight. No target exceeds ``max_epochs`` times its
    source's size; the excess is shared again by weight until none is above.
    That ends at one common level: a source gets ``weight * level`` or its
    limit. Sorted by limit per weight, the first sources are at their limits,
    and the level follows from running totals.
    """
    ranked = row_numbers(sizes, [F.col("source").isNull(), F.col("source")], name="place", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    limited = (ranked.withColumn("weight", weight)
               .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    totals = running_sums(limited, [F.col("ratio"), F.col("place")], ["limit", "weight"])
    whole = sizes.agg(F.sum("source_size").cast("double").alias("whole")).crossJoin(
        limited.agg(F.sum("weight").alias("weights")))
    # The level if exactly the sources before this one are at their limits.
    before = totals.crossJoin(F.broadcast(whole)).withColumn(
        "level", (F.col("whole") - (F.col("limit_cum") - F.col("limit")))
        / (F.col("weights") - (F.col("weight_cum") - F.col("weight"))))
    level = before.where("level <= ratio").agg(F.min_by("level", F.struct("ratio", "place")).alias("level"))
    return limited.crossJoin(F.broadcast(level)).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = MAX_EPOCHS,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``id, size, source, source_size, target, taken`` for every row of ``docs``.

    ``size`` is the text's number of words, ``taken`` the number of words the
    mix takes from it, repeats counted: ``taken div size`` whole copies and
    the first ``taken mod size`` words. The same input gives the same mix.

    A NULL or empty text has size 0 and is never taken. NULL is a source of its
    own. Rows that repeat an id are separate documents; equal ones are
    interchangeable. Other columns are not read.
    """
    sized = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                     word_count(F.col(text_col)).alias("size")))
    sizes = checkpointed(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = (checkpointed(source_targets(sizes, weights, max_epochs))
               .withColumnRenamed("source", "of"))
    shuffled = sized.withColumn("key", F.xxhash64("id", F.lit(seed)))
    placed = running_sums(shuffled, [F.col("key"), F.col("id"), F.col("size")], ["size"], group=["source"])
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("size_cum").cast("long") - F.col("size"))))
    return joined.select("id", "size", "source", "source_size", "target",
                         (epochs * F.col("size") + part).cast("long").alias("taken"))
