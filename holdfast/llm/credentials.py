"""Secrets in texts, with the parts of credentials linked where they stand together.

Labelled secrets, access key ids and long hexadecimal strings are reported
wherever they occur. Account names, strings that merely look random and addresses
of services are weak candidates: each means something only beside its complement,
a secret beside what it opens. So the parts of a text are joined by their
distance, and a weak one is reported when a complementary part lies in its scope.

A regular expression cuts a text into matches and the pieces between them; the
running total of their lengths gives the places. Only lengths leave the scan, never
a secret, and scopes are joined by text and stretch of ``reach`` characters, so one
long text is spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.components import checkpointed

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6  # characters of a labelled secret
# Patterns by kind, in the order of equal starts. The first three are certain, the others weak.
PATTERNS = {
    "assign": r"(?i)(?:password|passwd|secret|token|api_?key)" + VALUE,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": r"(?i:\b(?:client|account|access[_-]?key|user|login)[_-]?(?:id|name)?)" + VALUE + r"|\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16,}",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}",
    "endpoint": r"""(?i)\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqp)://[^\x00-\x20"'<>]+""",
}
CERTAIN = ("assign", "access", "hex")
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "secret")
COMPLEMENTS = {"identifier": SECRETS, "secret": (*IDENTIFIERS, "endpoint"), "endpoint": SECRETS}


def _matches(kind: str) -> Column:
    """``kind, gap, size, value``: the characters before each match, in it and in its value; NULL without matches."""
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    lengths = lambda texts: F.transform(texts, F.char_length)
    value = lengths(F.regexp_extract_all(text, pattern, F.lit(1 if kind == "assign" else 0)))
    found = F.arrays_zip(lengths(F.split(text, PATTERNS[kind])).alias("gap"),
                         lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"), value.alias("value"))
    number = list(PATTERNS).index(kind)
    return F.when(text.rlike(PATTERNS[kind]), F.transform(found, lambda m, n: F.struct(
        F.lit(number).alias("kind"), n.alias("n"), m["gap"].alias("gap"), m["size"].alias("size"), m["value"].alias("value"))))


def parts_of(scanned: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of all matches."""
    found = scanned.where(F.size("found") > 0).select("row", F.explode("found").alias("m")).select("row", "m.*")
    so_far = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("n"))
    # the last piece of a text has no match behind it, so its other lengths are NULL
    return (found.withColumn("end", so_far).where(F.col("size").isNotNull())
            .where((F.col("kind") != list(PATTERNS).index("assign")) | (F.col("value") >= LEAST_VALUE))
            .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak ones of ``parts`` that have a complement at most ``reach`` characters away and overlap no certain one."""
    names = list(PATTERNS)
    stretch = lambda lo, hi: F.explode(F.sequence(F.floor(lo / reach), F.floor(hi / reach))).alias("stretch")
    weak = parts.where(F.col("kind") >= len(CERTAIN)).select(
        "row", "kind", "start", "end", stretch(F.col("start") - reach, F.col("end") + reach))
    near = parts.select("row", F.col("kind").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"),
                        stretch(F.col("start"), F.col("end")))
    meets = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        meets |= (F.col("kind") == names.index(kind)) & F.col("other").isin([names.index(o) for o in others])
    covered = (F.col("other") < len(CERTAIN)) & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to"))
    return (weak.join(near, ["row", "stretch"])
            .where((F.col("from") <= F.col("end") + reach) & (F.col("start") <= F.col("to") + reach))
            .groupBy("row", "kind", "start", "end").agg(F.bool_or(meets).alias("meets"), F.bool_or(covered).alias("covered"))
            .where("meets AND NOT covered").select("row", "kind", "start", "end"))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """``id, spans`` for every row of ``docs``: the secrets and linked parts of credentials in its text.

    ``spans`` lists ``start``, ``kind`` and ``end`` by start and by the order of
    ``PATTERNS``; places count characters, ``end`` is the one after the last.
    ``reach`` is the scope of a weak candidate to either side.

    A NULL text is empty. Rows that repeat an id are searched each by itself. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = F.flatten(F.array_compact(F.array(*[_matches(kind) for kind in PATTERNS])))
    scanned = checkpointed(texts.select("id", F.monotonically_increasing_id().alias("row"), found.alias("found")))
    parts = parts_of(scanned)
    spans = parts.where(F.col("kind") < len(CERTAIN)).unionByName(linked(parts, reach))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    named = F.transform(F.coalesce("spans", F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")), lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))
    return scanned.select("row", "id").join(spans, "row", "left").select("id", named.alias("spans"))
