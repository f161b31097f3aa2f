"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# The columns after n_chars are extra ones whose names the operators use for their own results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, size string, taken string, component_id string, score string")
COMMON = {"en": "the of and thing with that from have this they will would there their".split(),
          "de": "der und nicht schon auch über ein eine wird sind haben werden wenn doch".split()}


def row(key, text, lang="en", source="a"):
    return (key, text, lang, source, None if text is None else len(text), "x", None, "y", "z", "")


@pytest.fixture(scope="module")
def good():
    """200 clean texts, in English and German by turns."""
    rng = random.Random(3)
    return [row(i, " ".join(rng.choice(COMMON[lang]) for _ in range(rng.randint(30, 90))), lang, "ab"[i % 3 == 0])
            for i in range(200) for lang in [("en", "de")[i % 2]]]


@pytest.fixture(scope="module")
def data_dir(spark, good, tmp_path_factory):
    """A folder with labels: texts of clean words are good, those of signs are not."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)
    bad = [row(1000 + i, " ".join(rng.choice(["$$$", "#!", "click", ">>>"]) for _ in range(50))) for i in range(100)]
    odd = [row(300, None), row(301, ""), row(302, " \n\t"), row(303, good[1][1], "de"), row(304, good[1][1], None, None),
           row(5, good[5][1], "de", "a"), row(None, good[7][1] + " und auch", "de"), row(None, None, None, None),
           row(305, " ".join(g[1] for g in good[::2]) * 20)]
    spark.createDataFrame(good + bad + odd, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1) for r in good] + [(r[0], 0) for r in bad] + [(None, 1), (7, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_language_stage_drops_blank_texts_only(spark, docs, data_dir):
    kept = pipeline.keep_known_languages(spark, docs, data_dir)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert set(range(200)) | {303, 304, 305} <= set(found) and not {300, 301, 302} & set(found)
    assert found[5] == 2 and found[None] == 2


def test_quality_stage_keeps_good_texts(spark, docs, data_dir):
    kept = pipeline.keep_good_quality(spark, docs, data_dir)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert set(range(200)) | {303, 304, 305} <= set(found)
    assert not {i for i in found if i is not None and i >= 1000}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, data_dir):
    kept = pipeline.drop_near_duplicates(spark, docs.where("doc_id IS NULL OR doc_id < 1000"), data_dir)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert set(range(200)) | {300, 301, 302, 305} <= set(found) and not {303, 304} & set(found)
    assert found[5] == 1 and found[None] == 2


def test_mix_stage_repeats_and_cuts_documents(spark, docs, data_dir):
    mixed = pipeline.mix_to_weights(spark, docs, data_dir)
    assert mixed.columns == docs.columns
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    target = {r.source: r.target for r in pipeline.mix_sources(docs).select("source", "target").distinct().collect()}
    for source, wanted in target.items():
        assert abs(taken.get(source, 0) - wanted) <= 3  # rows that repeat an id share their budget
    assert mixed.where("n_chars <> length(text)").isEmpty()
    assert not {300, 301, 302} & set(ids(mixed))


def test_stages_on_an_empty_table(spark, docs, data_dir):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_whole_pipeline(spark, docs, data_dir):
    assert "TOKENIZER_DIR" in os.environ
    pieces = pipeline.run(spark, data_dir)
    found = set(ids(pieces))
    assert set(range(200)) & found and not {i for i in found if i is not None and (i >= 1000 or 300 <= i < 305)}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
