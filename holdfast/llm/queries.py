"""The training-data jobs over stored tables: each takes (spark, data_dir) and returns its result.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.credentials import CERTAIN, find_credentials
from holdfast.llm.embeddings import near_duplicate_vectors
from holdfast.llm.fingerprints import compare_edited
from holdfast.llm.language import identify_languages
from holdfast.llm.licences import scan_licences
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import fit_quality, quality_score
from holdfast.llm.url_rules import judge_urls
from holdfast.llm.warc import archive_pages

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))
GOOD_FROM = 0.3  # score from which a text counts as good


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 5, 2, 1, 5, 2, 1, ..."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token ids in as few sequences of 2,048 as the search finds.

    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), tokenizer).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules allow, with redirects and canonical links followed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(table(spark, data_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all texts, each compared with an edited version and with the next text."""
    return compare_edited(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document from its text, its declared language and its source."""
    return identify_languages(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document: all of them, and the nearest to its template."""
    found = scan_licences(table(spark, data_dir, "documents"))
    best = F.array_max(F.transform("found", lambda x: F.struct(x["dice"], x["licence"])))
    return found.select(F.col("id").alias("doc_id"), best["licence"].alias("licence"), best["dice"].alias("dice"),
                        F.size("found").alias("n_found"), "found")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, by a model that never saw the labels of the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~fifth).select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    weights = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return (docs.select("doc_id", fifth.alias("held_out"), quality_score(docs, weights, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads stored once."""
    number = lambda c: F.nullif(F.regexp_extract(c, r"^<urn:page:(\d*)>$", 1), F.lit("")).cast("long")
    return archive_pages(table(spark, data_dir, "pages")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "intact")


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document gives away secrets: counts and a digest of the certain ones, and all of them as text."""
    found = find_credentials(table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(kind) for kind in CERTAIN],
                        F.sha2(text(certain).cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))
