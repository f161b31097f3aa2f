"""Periodic runs of words, found on the texts' Re-Pair grammar.

A run is a stretch of consecutive words that repeats with its smallest period,
``REPEATS`` times at least, and can't be extended.

1. The words of many texts are numbered, and pairs of neighbours that occur more
   than once are replaced by new symbols, the frequent ones first, round after
   round. So a passage that many texts share becomes one symbol.
2. A run that lies in a symbol crosses the boundary between the two halves of
   exactly one symbol below it. So each symbol is searched once, and only for runs
   over its own boundary; with the runs of its halves these are all it holds.
3. They are carried over to every place where the symbol stands. The symbols left
   in a text are joined in halves in the same way, and a run that goes on beyond
   a boundary replaces its parts.

A run reaches over a boundary with half its words on one side, so some
``WINDOW`` words beside the boundary recur at the distance of its period. That
gives the few periods to try; each is then followed word by word.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, REPEATS = 24, 3   # the shortest run, in words and in periods
WINDOW = 4                     # words sure to recur beside a boundary, given the two limits above
WORDS_AT_ONCE = 1 << 19        # texts share a grammar up to this many words
LEAST_GAIN = 0.005             # part of the symbols that a round must replace to be followed by another

Run = tuple[int, int, int]     # first word, word after the last one, period


class Grammar:
    """Symbols over ``words`` (numbers) that don't reach over the edges of a text (``text``: its number, for each word)."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.words = words
        mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        spots = max(len(words) - WINDOW + 1, 0)
        self.windows = np.arange(len(words), dtype=np.uint64)
        self.windows[:spots] = sum(np.roll(mixed, -n)[:spots] * np.uint64(2 * n + 1) ** np.uint64(3) for n in range(WINDOW))
        self.first = int(words.max(initial=-1)) + 1           # the first symbol that stands for a pair
        self.rules: list[tuple[int, int, int, int, int]] = []  # left, right, a place, its middle, its end
        self.symbols, self.starts = words.astype(np.int64), np.arange(len(words) + 1)
        while self._replace_pairs(text):
            pass
        self.runs: dict[int, list[Run]] = {}
        for number, (left, right, start, middle, end) in enumerate(self.rules, self.first):
            if end - start >= LEAST_WORDS:
                inside = self.runs_of(left, 0) + self.runs_of(right, middle - start)
                across = [(s - start, e - start, p) for s, e, p in self.runs_across(start, middle, end)]
                self.runs[number] = joined(inside, across)

    def _replace_pairs(self, text: np.ndarray) -> bool:
        """Replace, of all pairs that overlap, the most frequent; whether it pays to go on."""
        symbols, starts = self.symbols, self.starts
        if len(symbols) < 2:
            return False
        pair, _ = pd.factorize(symbols[:-1] * (self.first + len(self.rules)) + symbols[1:])
        pair[text[starts[:-2]] != text[starts[1:-1]]] = -1
        count = np.bincount(pair + 1)
        count[0] = 0
        rank = np.where(count > 1, count * len(count) + np.arange(len(count)), 0)[pair + 1]
        heads = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])  # equal symbols in a row: every other pair
        top = rank[heads]
        best = (top > np.r_[0, top[:-1]]) & (top > np.r_[top[1:], 0])
        sizes = np.diff(np.r_[heads, len(pair)])
        chosen = np.repeat(best, sizes) & ((np.arange(len(pair)) - np.repeat(heads, sizes)) % 2 == 0)
        at = np.flatnonzero(chosen)
        new, distinct = pd.factorize(pair[at])
        once = np.bincount(new, minlength=1) < 2
        at, new = at[~once[new]], new[~once[new]]
        if not len(at):
            return False
        new, distinct = pd.factorize(new)
        where = at[np.unique(new, return_index=True)[1]]
        base = self.first + len(self.rules)
        self.rules += zip(symbols[where].tolist(), symbols[where + 1].tolist(), starts[where].tolist(),
                          starts[where + 1].tolist(), starts[where + 2].tolist())
        symbols = symbols.copy()
        symbols[at] = base + new
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        self.symbols, self.starts = symbols[keep], starts[np.r_[keep, True]]
        return len(at) >= LEAST_GAIN * len(symbols)

    def runs_of(self, symbol: int, start: int) -> list[Run]:
        """The runs of a symbol that stands at ``start``."""
        return [(s + start, e + start, p) for s, e, p in self.runs.get(symbol, ())]

    def runs_across(self, start: int, middle: int, end: int) -> list[Run]:
        """The runs of the words from ``start`` to ``end`` that reach over ``middle``."""
        windows, longest, found = self.windows, (end - start) // REPEATS, []
        after = (windows[middle + 1:min(middle + longest, end - WINDOW) + 1] == windows[middle]).nonzero()[0] + 1
        last = middle - WINDOW
        before = (windows[max(start, last - longest):max(start, last)][::-1] == windows[last]).nonzero()[0] + 1
        if not len(after) and not len(before):
            return found
        tried = sorted([(p, middle) for p in after.tolist()] + [(p, middle - 1 - p) for p in before.tolist()])
        while tried:
            period, spot = tried.pop(0)
            s, e = self._follow(spot, period, start, end)
            if s < middle < e and e - s >= max(LEAST_WORDS, REPEATS * period) and (s, e, period) not in found:
                found.append((s, e, period))
            if e - s >= 2 * period:  # its multiples are periods of the same stretch
                tried = [(p, at) for p, at in tried if p % period or p > e - s or not s <= at <= at + p < e]
        return found

    def _follow(self, spot: int, period: int, start: int, end: int) -> tuple[int, int]:
        """The longest stretch around ``spot`` whose words recur after ``period``."""
        words, step, high = self.words, 16, spot
        while high < end - period:
            stop = min(high + step, end - period)
            other = (words[high:stop] != words[high + period:stop + period]).nonzero()[0]
            if len(other):
                high += int(other[0])
                break
            high, step = stop, step * 4
        step, low = 16, spot
        while low > start:
            stop = max(low - step, start)
            other = (words[stop:low] != words[stop + period:low + period]).nonzero()[0]
            if len(other):
                low = stop + int(other[-1]) + 1
                break
            low, step = stop, step * 4
        return low, high + period

    def runs_between(self, lo: int, hi: int) -> list[Run]:
        """All runs of a text, which is the symbols from ``lo`` to ``hi``."""
        start, end = int(self.starts[lo]), int(self.starts[hi])
        if end - start < LEAST_WORDS:
            return []
        if hi - lo == 1:
            return self.runs_of(int(self.symbols[lo]), start)
        middle = min(max(bisect.bisect_left(self.starts, (start + end) // 2, lo, hi), lo + 1), hi - 1)
        inside = self.runs_between(lo, middle) + self.runs_between(middle, hi)
        return joined(inside, self.runs_across(start, int(self.starts[middle]), end))


def joined(inside: list[Run], across: list[Run]) -> list[Run]:
    """The runs of both halves and those across their boundary, without the parts of longer ones."""
    return [r for r in inside if not any(s <= r[0] and r[1] <= e and p == r[2] for s, e, p in across)] + across


def find_runs(texts: list[list[bytes]]) -> Iterator[list[Run]]:
    """The runs of each text, given as its words, by start and period."""
    sizes = np.array([len(t) for t in texts])
    words, _ = pd.factorize(np.array([w for t in texts for w in t], object))
    grammar = Grammar(words, np.repeat(np.arange(len(texts)), sizes))
    edges = np.searchsorted(grammar.starts, np.r_[0, np.cumsum(sizes)])
    first = np.cumsum(sizes) - sizes
    for lo, hi, at in zip(edges.tolist(), edges[1:].tolist(), first.tolist()):
        yield sorted((s - at, e - at, p) for s, e, p in grammar.runs_between(lo, hi)) if hi > lo else []


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with one period left of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, end, period in runs:
            kept[start + period:end] = False
        words = [words[n] for n in np.flatnonzero(kept)]
    return b" ".join(words)


SCHEMA = pa.schema([("id", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    ("collapsed", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> pa.RecordBatch:
        runs = list(find_runs(texts))
        rows = [[{"start": s, "length": e - s, "period": p} for s, e, p in r] for r in runs]
        plain = [collapsed(t, r).decode() for t, r in zip(texts, runs)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((ids, rows, plain), SCHEMA)], schema=SCHEMA)

    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            texts.append((text.as_py() or b"").split())
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE:
                yield found()
                ids, texts, size = [], [], 0
        if ids:
            yield found()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and
    ``period`` of each run, by start and period. ``collapsed`` is the text with
    single spaces between words and only the first period of each run.

    Words are parted by ASCII white space. A NULL or blank text has no words. Rows
    that repeat an id are searched each by itself. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(_scan, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """``found`` (as ``periodic_runs`` returns it) as figures and digests, one row each.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of its
    periods) are those of the run with the most periods, NULL without runs.
    ``runs_sha256`` covers the lines ``start,length,period`` of all runs.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
