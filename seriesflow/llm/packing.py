"""Packing of tokenised documents into sequences of a fixed length.

Best-fit decreasing: a document longer than a sequence is first cut into full
windows.  What is left of each document goes, longest first, into the open
window with the least room that still holds it; a segment tree over the room
that windows have left finds it.

A null text counts as empty, so it takes one id, the end mark.  Repeated rows
are packed each on its own.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder(dict):
    """Ids of texts by a byte-level tokenizer file, word by word.

    The tokenizer never joins characters across a blank that a visible
    character follows, so the ids of a text are those of its words, and each
    word is encoded once and remembered here, up to about `max_words` words.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.max_words = max_words

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        ids = self.coder.encode(text, allowed_special="all") if "<|" in text else self.coder.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        if re.search(r" (?:\s|$)", text):
            return self.encode(text)
        first, *words = text.split(" ")
        if len(self) > self.max_words:
            self.clear()
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document's ids, with `end_id` behind them, into pieces of at most `size`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = WordEncoder(tokenizer), end_id.to_bytes(4, "little"), 4 * size
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.ids(text.as_py() or "") + end
                rows += [(doc_id, at // 4, min(step, len(ids) - at) // 4, crc32(ids[at:at + step]), len(ids) // 4)
                         for at in range(0, len(ids), step)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class OpenWindows:
    """Windows that still have room, found by the least room that suffices.

    `tree` is a segment tree over the amounts of room: a node counts the open
    windows of its range.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least `length`."""
        node, tree = length + self.leaves, self.tree
        while not tree[node]:
            while node & 1:  # a right child: go on behind the parent's range
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; `lengths` come longest first."""
    placed, windows, n = [], OpenWindows(size), 0
    for length in lengths:
        window, room = windows.take(length) or (n, size)
        n += window == n
        placed.append((window, size - room))
        windows.add(window, room - length)
    return placed


def pack(pieces: DataFrame, size: int = 2048, pieces_per_task: int = 100_000) -> DataFrame:
    """Give every piece its sequence_id and its offset there.

    The pieces are dealt evenly to tasks, whatever documents they belong to,
    and each task packs its own.  So a task's memory is bounded, and the price is one
    sequence per task that may stay half empty.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat([pd.DataFrame(columns=[c.split()[0] for c in PIECES.split(", ")], dtype="int64"), *batches])
        own = own.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit(own["length"].tolist(), size)
        first = TaskContext.get().partitionId() << 32
        yield own.assign(sequence_id=[first + window for window, _ in placed], offset=[at for _, at in placed])

    tasks = -(-pieces.count() // pieces_per_task) or 1
    return pieces.repartition(tasks).mapInPandas(place, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Tokenise `docs` and pack them; one row per piece."""
    return pack(stored(token_pieces(docs, tokenizer, size), "token-pieces"), size)
