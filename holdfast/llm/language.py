"""Language identification by fusing evidence in Bayes' rule.

- The text: likelihoods of all its byte trigrams under one model per language,
  fitted on a bounded sample of each declared language.
- The declared language, as markup states it: how often each declaration goes
  with each language in the whole corpus.
- Where the text comes from: a prior for each host. Hosts with few documents
  lean on their domain, domains on their address suffix, suffixes on the corpus.

The counts behind the last two are sums of text-only probabilities over all
documents, by grouped aggregation. A text that fits no known language better
than evenly spread trigrams is undetermined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import checkpointed
from holdfast.llm.sampling import sample_of_each_label

TRIGRAMS = 1 << 16      # hashed byte trigrams of a model
SAMPLE_ROWS = 1_000     # declared texts of each language that its model is fitted on
BUSY_SHARE = 0.001      # part of all documents from which a host's prior is sent to every task; at most 1,000 hosts have it
DEPENDENCE = 8.0        # overlapping trigrams count as independent after division by this
PSEUDO = 5.0            # documents that the level above counts for in a smoothed prior
UNDETERMINED = "und"
# The two-letter language codes of ISO 639; other declarations count as none.
CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn
ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os
pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw
ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu""".split()

NUMBERS = re.compile(rb"[^\s]*[0-9][^\s]*")  # words with a digit tell nothing of the language
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigram_places(text: bytes) -> np.ndarray:
    """Hashed trigrams of the letters of a UTF-8 text, A-Z in lower case, other ASCII signs as spaces."""
    letters = NUMBERS.sub(b"", text).translate(LETTERS).lower()
    signs = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    joined = (signs[:-2] << np.uint32(16)) | (signs[1:-1] << np.uint32(8)) | signs[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def fit_models(texts: list[bytes], labels: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each trigram; the last column is the undetermined one."""
    names = sorted(set(labels))
    counts = np.full((TRIGRAMS, len(names) + 1), 0.05)
    for text, label in zip(texts, labels):
        counts[:, names.index(label)] += np.bincount(trigram_places(text), minlength=TRIGRAMS)
    counts[:, -1] = 1
    return [*names, UNDETERMINED], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_on_sample(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """``fit_models`` on ``sample`` (``text, label``), run in one task; no text reaches the driver."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            data = pd.concat(parts)
            names, model = fit_models(data["text"].tolist(), data["label"].tolist())
            yield pd.DataFrame({"names": [names], "model": [model.tobytes()]})

    found = sample.select("text", "label").repartition(1).mapInPandas(fit, "names array<string>, model binary").collect()
    if not found:
        return fit_models([], [])
    names = list(found[0]["names"])
    return names, np.frombuffer(found[0]["model"], np.float32).reshape(TRIGRAMS, len(names))


def text_probabilities(model: np.ndarray, text: bytes | None) -> np.ndarray:
    """Log likelihood of each language, 0 for the best; all 0 without text."""
    if not text or not text.strip():
        return np.zeros(model.shape[1])
    counts = np.bincount(trigram_places(text), minlength=TRIGRAMS) if len(text) > TRIGRAMS else None
    total = counts @ model if counts is not None else model[trigram_places(text)].sum(axis=0, dtype=np.float64)
    return (total - total.max()) / DEPENDENCE


def _shares(weights: Column) -> Column:
    """An array of log weights as probabilities."""
    raised = F.transform(weights, lambda x: F.exp(x - F.array_max(weights)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _sums(by: list[str], df: DataFrame, size: int, column: str) -> DataFrame:
    return df.groupBy(*by).agg(F.array(*[F.sum(F.col(column)[i]) for i in range(size)]).alias("sums"))


def _smoothed(sums: Column, above: Column) -> Column:
    total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(sums, above, lambda s, p: (s + PSEUDO * p) / (total + PSEUDO))


def host_priors(scored: DataFrame, size: int) -> DataFrame:
    """``host, prior, busy``: language shares of each host, smoothed by domain, address suffix and corpus.

    ``busy`` marks hosts with at least ``BUSY_SHARE`` of all documents.
    """
    total = lambda sums: F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    labels = F.split("host", r"\.")
    hosts = _sums(["host"], scored, size, "text_share").withColumn(
        "domain", F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")).withColumn(
        "suffix", F.element_at(labels, -1))
    domains = _sums(["domain", "suffix"], hosts, size, "sums")
    suffixes = _sums(["suffix"], domains, size, "sums")
    corpus = _sums([], suffixes, size, "sums").select(
        total(F.col("sums")).alias("all"), _smoothed(F.col("sums"), F.array(*[F.lit(1.0 / size)] * size)).alias("above"))
    suffixes = suffixes.crossJoin(F.broadcast(corpus)).select("suffix", "all", _smoothed(F.col("sums"), F.col("above")).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", "all", _smoothed(F.col("sums"), F.col("above")).alias("above"))
    return hosts.join(domains, "domain").select("host", _smoothed(F.col("sums"), F.col("above")).alias("prior"),
                                                (total(F.col("sums")) >= BUSY_SHARE * F.col("all")).alias("busy"))


def declaration_odds(scored: DataFrame, size: int) -> DataFrame:
    """``declared, odds``: log probability of each declaration in each language, add-one smoothed."""
    declared = _sums(["declared"], scored, size, "text_share")
    whole = _sums([], declared, size, "sums").withColumnRenamed("sums", "whole")
    return declared.crossJoin(F.broadcast(whole)).select(
        "declared", F.zip_with("sums", "whole", lambda s, w: F.log((s + 1.0) / (w + 10.0))).alias("odds"))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
                       host_col: str = "source", least: float = 0.5, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id, language, probability, accepted`` for every row of ``docs``.

    ``host_col`` names the column with a host name or any other name of the
    origin. A document is accepted when its text has visible characters and a
    known language reaches the probability ``least``. ``rows`` bounds the texts
    of each declared language that its model is fitted on.

    A NULL or blank text is not accepted and gets the language that the other
    evidence suggests. A NULL declaration or host is a value of its own. Rows
    that repeat an id are judged each by itself. Other columns are not read.
    """
    code = F.lower(F.regexp_extract(F.coalesce(F.col(declared_col), F.lit("")), r"^\s*([A-Za-z]*)", 1))
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.when(code.isin(CODES), code).otherwise("").alias("declared"),
        F.lower(F.coalesce(F.col(host_col).cast("string"), F.lit(""))).alias("host"))
    labels = texts.where("declared <> ''").select("id", F.col("declared").alias("label"))
    names, model = fit_on_sample(sample_of_each_label(texts, labels, rows))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [text_probabilities(sent.value, t) for t in batch["text"]]
            yield batch.drop(columns="text").assign(weights=weights, blank=[not t.strip() for t in batch["text"]])

    weighed = texts.mapInPandas(weigh, "id long, declared string, host string, weights array<double>, blank boolean")
    scored = checkpointed(weighed.withColumn("text_share", _shares(F.col("weights"))))
    # At most one row for each code and one without.
    declared = scored.join(F.broadcast(declaration_odds(scored, len(names))), "declared")
    # The hosts with very many documents are few, so their priors go to the documents; the others meet by host.
    priors = checkpointed(host_priors(scored, len(names)))
    busy = F.broadcast(priors.where("busy").drop("busy"))
    joined = declared.join(busy, "host").unionByName(
        declared.join(busy, "host", "left_anti").join(priors.where("NOT busy").drop("busy"), "host"))
    fused = F.zip_with(F.zip_with("weights", "odds", lambda a, b: a + b), "prior", lambda a, b: a + F.log(b))
    known = F.array(*[F.lit(n) for n in names])
    out = joined.select("id", "blank", _shares(fused).alias("shares"))
    best = out.select("id", "blank", F.array_max("shares").alias("probability"),
                      F.element_at(known, F.array_position("shares", F.array_max("shares")).cast("int")).alias("language"))
    accepted = ~F.col("blank") & (F.col("language") != UNDETERMINED) & (F.col("probability") >= least)
    return best.select("id", "language", "probability", accepted.alias("accepted"))
