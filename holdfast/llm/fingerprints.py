"""Merkle fingerprints of documents.

A text is cut into passages: lines, and in them clauses. Long clauses are cut
further, after words that end in certain letters, so an unpunctuated text has
many passages too, and the same words are cut alike in an edited text. In
scripts without spaces two such letters in a row do this. Passages are the leaves
of a hash tree. A section closes after a passage whose own hash says so,
about every eighth, so an insertion changes the sections it touches and no
others. Section hashes make up the root.

A fingerprint is text: the root, then each section as ``/`` and eight hex
digits for each of its passages. Equal texts have equal roots. Where roots
differ, the differing sections locate the edit, and the share of common
passages tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.ranking import row_numbers
from holdfast.llm.components import checkpointed

LONG = 30       # characters from which a clause is cut further
LONGEST = 160   # characters of a passage, also where no word ends in a chosen letter

LATIN = "aeimquy\u00e1\u00e9\u00ed\u00f3\u00fa"
# First and last letter of other scripts, and how far apart the chosen groups start; each takes a quarter of that.
SCRIPTS = (("\u03b1", "\u03c9", 4), ("\u0430", "\u045f", 4), ("\u05d0", "\u05ea", 4), ("\u0620", "\u064a", 4),
           ("\u0900", "\u0dff", 16), ("\u0e00", "\u109f", 8), ("\u1780", "\u17dc", 8), ("\u3040", "\u30ff", 8),
           ("\u3400", "\u9fff", 256), ("\uac00", "\ud7a3", 1024))
OTHERS = "".join(f"{chr(c)}-{chr(c + step // 4 - 1)}" for low, high, step in SCRIPTS for c in range(ord(low), ord(high) + 1, step))
UNSPACED = "\u0e00-\u109f\u1780-\u17dc\u3040-\u30ff\u3400-\u9fff"
CLAUSE_END = r"(?<=[.,;:!?|\u060c\u061b\u061f\u06d4\u0964]\s)|(?<=[\n\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f\u104a\u104b\u17d4])"
# The many groups of OTHERS are tried only behind a letter that may be in them.
WORD_END = (rf"(?<=\s)(?:(?<=[{LATIN}]\s)|(?<=[^\x00-\u036f]\s)(?<=[{OTHERS}]\s))"
            rf"|(?<=[{UNSPACED}])(?<=[{OTHERS}]{{2}})")
PART = rf"(?s).{{{LONG},{LONGEST}}}?(?:{WORD_END}|\z)|.{{1,{LONGEST}}}"


def passages(text: Column) -> Column:
    """The passages of a text in order; joined they are the text."""
    return F.flatten(F.transform(F.split(text, CLAUSE_END), lambda clause: F.when(
        F.length(clause) > LONG, F.regexp_extract_all(clause, F.lit(PART), F.lit(0))).otherwise(F.array(clause))))


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of ``text_col``; a NULL text counts as empty."""
    parts = passages(F.coalesce(F.col(text_col), F.lit("")))
    leaves = F.array_join(F.transform(parts, lambda p: F.substring(F.sha2(p, 256), 1, 16)), " ")
    sections = F.split(leaves, "(?<=[01]) ")
    root = F.sha2(F.array_join(F.transform("_sections", lambda s: F.sha2(s, 256)), ""), 256)
    short = F.regexp_replace(F.array_join("_sections", "/"), "([0-9a-f]{8})[0-9a-f]{8} ?", "$1")
    return df.withColumn("_sections", sections).withColumn(name, F.concat(root, F.lit("/"), short)).drop("_sections")


def section_list(fingerprint: Column) -> Column:
    return F.slice(F.split(fingerprint, "/"), 2, 1 << 30)


def changed_sections(one: Column, other: Column) -> Column:
    """Numbers, from 1, of the sections of ``one`` that ``other`` lacks."""
    sections = section_list(one)
    return F.transform(F.array_except(sections, section_list(other)),
                       lambda s: F.array_position(sections, s).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Dice coefficient of the passages of two fingerprints, 0 to 1; 1 for equal texts."""
    a, b = (F.array_distinct(F.regexp_extract_all(F.substring(x, 65, 1 << 30), F.lit("[0-9a-f]{8}"), F.lit(0)))
            for x in (one, other))
    return F.when(one == other, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1)))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edited text has its last third replaced by the start of the next
    document, in falling order of ids (the first follows the last). Returns
    ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last is the likeness to the next document.

    NULL texts are empty ones. Rows with a NULL id come last in the order. Of
    rows that repeat an id, the smallest text is the one that others see next.
    """
    first = F.lit(-(1 << 63)).cast("long")
    # Both joins below read exactly these columns, so the texts are shuffled once.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), first).alias("key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = texts.groupBy("key").agg(F.max(F.floor(F.length("text") / 3)).alias("third"))
    order = checkpointed(row_numbers(sizes, [F.col("key").desc()], name="place", start=0))
    count = order.count()
    before = order.select(F.col("key").alias("for_key"), F.col("third").alias("wanted"),
                          ((F.col("place") + 1) % max(count, 1)).alias("place"))
    asked = order.select("key", "place").join(before, "place").drop("place")
    given = with_fingerprint(texts.join(asked, "key"), "text", "next_fingerprint").select(
        F.col("for_key").alias("key"), F.expr("left(text, wanted)").alias("start"), "next_fingerprint")
    given = given.groupBy("key").agg(F.min(F.struct("start", "next_fingerprint")).alias("next"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    joined = texts.join(given, "key").withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.left("text", n - third), F.left("next.start", third)))
    out = with_fingerprint(with_fingerprint(joined, "text", "fingerprint"), "edited", "edited_fingerprint")
    return out.select(F.nullif("key", first).alias("id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                      "edited_fingerprint",
                      likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                      likeness(F.col("fingerprint"), F.col("next.next_fingerprint")).alias("near_next"))
