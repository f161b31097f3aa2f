"""A bounded, repeatable sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``id, text, label`` of at most ``rows`` labelled ids, chosen by a hash of the id.

    ``docs`` has ``id, text``, ``labels`` has ``id, label``. Only ids are sorted,
    and only the chosen ones are sent to the texts, so no text is shuffled. Of
    rows that repeat an id, one label counts.
    """
    chosen = (labels.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    return docs.join(F.broadcast(chosen), "id").select("id", "text", "label")


def sample_of_each_label(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Like ``labelled_sample``, with at most ``rows`` ids of each label, so rare labels are in it too."""
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    chosen = (labels.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.min("label").alias("label"))
              .withColumn("place", place).where(F.col("place") <= rows).drop("place"))
    return docs.join(F.broadcast(chosen), "id").select("id", "text", "label")
