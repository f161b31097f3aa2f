"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one before it kept, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` writes each result as Parquet to the shared
folder and reads it again, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.language import identify_languages
from holdfast.llm.mixing import WORD, mix_sources, word_count
from holdfast.llm.near_duplicates import near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import fit_quality, quality_score
from holdfast.llm.queries import GOOD_FROM, table
from holdfast.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop blank documents and those in no known language.

    Rows that repeat an id go only if all of them are rejected. Rows with a NULL id stay.
    """
    judged = identify_languages(docs).groupBy(F.col("id").alias("doc_id")).agg(F.max("accepted").alias("accepted"))
    return docs.join(judged.where("NOT accepted").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the table ``labels``, scores below the threshold."""
    labels = table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    weights = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return docs.where(quality_score(docs, weights, F.col("text")) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group sharing 80% of its five-word shingles.

    Of rows equal in id and text one stays. Rows with a NULL id are compared with nothing else.
    """
    found = near_duplicates(docs)
    copies = found.where("NOT kept").select(F.col("id").alias("doc_id")).distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = not found.groupBy("id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring each source to its share of words: a document appears as often as the mix takes it.

    Where a source's budget ends within a document, its last copy holds the words up to there. Documents without
    words are not in the mix. Rows equal in id and source are taken alike.
    """
    shares = (mix_sources(docs).where("size > 0").groupBy(F.col("id").alias("_id"), F.col("source").alias("_source"))
              .agg((F.sum("taken") / F.sum("size")).alias("_share")).where("_share > 0"))
    whole = F.floor("_share")
    part = F.when(F.col("_share") > whole, F.round((F.col("_share") - whole) * word_count(F.col("text")))).otherwise(0)
    taken = (docs.join(shares, docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source")))
             .withColumn("_whole", whole.cast("int")).withColumn("_part", part.cast("int"))
             .withColumn("_copy", F.explode(F.sequence(
                 F.lit(0), F.col("_whole") + (F.col("_part") > 0).cast("int"))))
             .where("_copy > 0"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                 1, F.col("_part")), "")
    cut = F.col("_copy") > F.col("_whole")
    return (taken.withColumn("text", F.when(cut, start).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents, as token ids, in as few sequences of 2,048 as the search finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
