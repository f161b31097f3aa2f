"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and one shorter
first piece; nothing is dropped and no shorter document is cut. The pieces that
don't fill a sequence are dealt to groups of bounded size and packed there:
best fit in falling order first, then a local search between the bins that are
still underfull. It moves a piece, exchanges one for one, or two for one, when
that raises the sum of squared fills, which pushes tokens towards the fuller
bins until some bins are empty.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.components import checkpointed

CAPACITY = 2048
GROUP_PIECES = 50_000       # pieces packed together in one task
SEARCHED_BINS = 64          # bins that the local search works on at a time
CACHED_CHUNKS = 1_000_000   # chunks of text whose ids a Python worker remembers
BYTE_SPACE = "\u0120"         # how byte-level vocabularies write a space


# How the usual byte-level vocabularies split a text before they merge bytes into tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WIDE_SPACE = re.compile(r"^ |\s | \s|\s$")  # a space beside another white space or an edge of the text


def byte_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, for a plain byte-level vocabulary numbered in the order of its merges; else None."""
    parts = json.loads(tokenizer.to_str())
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not parts["normalizer"] and split.get("type") == "ByteLevel" \
        and split.get("use_regex") and not split.get("add_prefix_space") \
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
    if not plain:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(pair)] for pair in model["merges"]]
    if merged != sorted(set(merged)) or len(merged) + 256 != len(vocabulary):
        return None
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]  # bytes written as themselves
    signs = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(signs[c] for c in token): n for token, n in vocabulary.items()}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class ChunkedEncoder:
    """Token ids of whole texts, remembering those of each space-separated chunk.

    The tokenizers meant here split a text before a single space that stands
    between two visible characters, so the chunks ``word``, `` word`` ... can be
    encoded apart. Chunks not met before are encoded in one go and told apart by
    the tokens that begin with a space. A text with any other white space next to
    a space is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(tokens.values()) + 1, bool)
        self.after_space[[n for token, n in tokens.items() if token.startswith(BYTE_SPACE)]] = True
        self.fast = byte_encoder(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.openings: dict[str, bytes] = {}  # chunks at the start of a text, without a space

    def _encode(self, text: str) -> np.ndarray:
        if self.fast and not any(token in text for token in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, chunks: list[str]) -> None:
        ids = self._encode(" " + " ".join(chunks))
        starts = np.flatnonzero(self.after_space[ids]).tolist()
        if len(starts) != len(chunks):
            raise ValueError("the tokenizer joins or splits words at spaces in an unknown way")
        ids = ids.tobytes()
        self.known.update((c, ids[4 * lo:4 * hi]) for c, lo, hi in zip(chunks, starts, [*starts[1:], len(ids) // 4]))

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers."""
        first, *rest = text.split(" ")
        if len(self.known) + len(self.openings) > CACHED_CHUNKS:
            self.known.clear()
            self.openings.clear()
        new = list(set(rest).difference(self.known))
        if not first or WIDE_SPACE.search(" ".join([first, *new])):
            return self._encode(text).tobytes()
        if new:
            self._learn(new)
        if first not in self.openings:
            self.openings[first] = self._encode(first).tobytes()
        return b"".join([self.openings[first], *map(self.known.__getitem__, rest)])


@functools.cache
def encoder_of(path: str) -> ChunkedEncoder:
    """One encoder for each Python worker and tokenizer; Spark finds this function by name, so it lasts between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return ChunkedEncoder(path)


def _cut(path: str, end_id: int, capacity: int):
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("crc", pa.int64())])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(key, n, lo, hi - lo, zlib.crc32(ids[4 * lo:4 * hi]))
                         for n, (lo, hi) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return cut


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []  # room left, bin
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect.bisect_left(open_bins, (lengths[piece], -1))
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(piece)
        if room > lengths[piece]:
            bisect.insort(open_bins, (room - lengths[piece], chosen))
    return bins


def _improve(source: list[int], target: list[int], lengths: list[int], room: int) -> bool:
    """Shift tokens from ``source`` to the at least as full ``target``: the best move or exchange that fits."""
    best, change = 0, None
    give = sorted({lengths[p]: p for p in source}.items())  # pieces of one length are as good as each other
    have = sorted({lengths[p]: p for p in target}.items())
    at = bisect.bisect_right(give, (room, len(lengths))) - 1
    if at >= 0:
        best, change = give[at][0], ([give[at][1]], [])
    for back, q in have:
        if best == room:
            break
        at = bisect.bisect_right(give, (room + back, len(lengths))) - 1  # the longest piece that fits in its place
        if at >= 0 and give[at][0] - back > best:
            best, change = give[at][0] - back, ([give[at][1]], [q])
    if best < room and len(source) > 1:
        twins = {}
        for p in source:
            twins.setdefault(lengths[p], []).append(p)
        for back, q in have:
            for size, p in give:
                at = bisect.bisect_right(give, (min(room + back - size, size), len(lengths))) - 1
                if at >= 0 and give[at][1] == p and len(twins[size]) == 1:
                    at -= 1
                if at >= 0 and size + give[at][0] - back > best:
                    other = give[at][1] if give[at][1] != p else twins[size][0]
                    best, change = size + give[at][0] - back, ([p, other], [q])
            if best == room:
                break
    if change is None:
        return False
    out, back = change
    source[:] = [p for p in source if p not in out] + back
    target[:] = [p for p in target if p not in back] + out
    return True


def _search(batch: list[int], bins: list[list[int]], fill: list[int], lengths: list[int], capacity: int,
            fewest: int) -> bool:
    """Improve the bins of ``batch`` among each other until nothing changes or ``fewest`` are left; whether anything did."""
    ever, changed = False, True
    while changed and len(fill) - fill.count(0) > fewest:
        changed = False
        batch = sorted((i for i in batch if 0 < fill[i] < capacity), key=lambda i: fill[i])
        for a in batch:
            for b in reversed(batch):
                while a != b and 0 < fill[a] <= fill[b] < capacity and \
                        _improve(bins[a], bins[b], lengths, capacity - fill[b]):
                    ever = changed = True
                    fill[a], fill[b] = (sum(lengths[p] for p in bins[x]) for x in (a, b))
    return ever


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Raise the sum of squared fills between underfull bins; returns the bins that aren't empty.

    Each round searches the emptiest bins, where most room is left, and then all
    underfull bins in batches that mix emptier with fuller ones. Every change
    raises the sum, so the search ends: when a whole round changes nothing, or
    when the bins are as few as the tokens allow.
    """
    fill = [sum(lengths[p] for p in b) for b in bins]
    fewest = max(-(-sum(fill) // capacity), sum(2 * n > capacity for n in lengths))
    changed = True
    while changed and len(fill) - fill.count(0) > fewest:
        under = sorted((i for i in range(len(bins)) if 0 < fill[i] < capacity), key=lambda i: fill[i])
        count = -(-len(under) // SEARCHED_BINS)
        changed = any([_search(batch, bins, fill, lengths, capacity, fewest)
                       for batch in (under[:SEARCHED_BINS], *(under[n::count] for n in range(count)))])
    return [b for b in bins if b]


def _pack(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        pieces = pd.concat(parts).sort_values(["id", "piece", "crc", "length"], ignore_index=True)
        lengths = pieces["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        for number, held in enumerate(bins):
            sequence[held] = number
            offset[held] = np.cumsum([0, *(lengths[p] for p in held[:-1])])
        group = TaskContext.get().partitionId()
        yield pieces.assign(sequence_id=sequence + (group << 32), offset=offset)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document lies.

    A document is its token ids by the tokenizer file ``tokenizer`` and then
    ``end_id``. Pieces of one ``sequence_id`` follow each other without a gap
    from offset 0.

    A NULL text is an empty one: its document is ``end_id`` alone. Rows with a
    NULL id or a repeated id are packed like any other. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = checkpointed(texts.mapInArrow(
        _cut(tokenizer, end_id, capacity), "id long, piece int, start long, length long, crc long"))
    short = pieces.where(F.col("length") < capacity)
    groups = -(-short.count() // GROUP_PIECES) or 1
    packed = short.repartition(groups).mapInPandas(
        _pack(capacity), "id long, piece int, start long, length long, crc long, sequence_id long, offset long")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionAll(full).withColumnRenamed("crc", "ids_crc32")
