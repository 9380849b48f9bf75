"""Ids of texts by a byte-pair vocabulary with word ends, and texts from ids.

Each distinct word is merged from its bytes once.  How a text is brought to normal
form and cut into words is read from the tokenizer file by its library.

A null text counts as empty and has no ids.  Each row is encoded on its own, so
repeated rows get the same ids and other columns play no part.  Very long
texts, and long runs of letters without a blank, take time in proportion to
their length.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

CHARS_AT_ONCE = 1_000_000  # characters of text encoded together
NEVER = 2**62  # rank of pairs that no merge joins
SHORT = 100  # letters from which on a heap finds the next merge of a word


class MergeRules:
    """The merges of a vocabulary: rank k joins a pair of tokens to token result[k]."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.rank_of = {(vocab[a], vocab[b]): k for k, (a, b) in enumerate(pairs)}
        self.result = [vocab[a + b] for a, b in pairs]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to single-byte tokens: lowest rank first, leftmost of equal ones."""
        ranks = self.rank_of
        if len(ids) < SHORT:
            found = [ranks.get(pair, NEVER) for pair in zip(ids, ids[1:])]
            while found and (rank := min(found)) != NEVER:
                at = found.index(rank)
                ids[at:at + 2] = [self.result[rank]]
                del found[at]
                # Only the pairs that hold the new token have changed.
                if at:
                    found[at - 1] = ranks.get((ids[at - 1], ids[at]), NEVER)
                if at < len(found):
                    found[at] = ranks.get((ids[at], ids[at + 1]), NEVER)
            return ids
        # A heap finds the next merge of a long word.
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        waiting = [(ranks[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            other = after[at]
            if other < 0 or ranks.get((ids[at], ids[other])) != rank:
                continue  # one of the two has merged since
            ids[at], ids[other], after[at], after[other] = self.result[rank], -1, after[other], -1
            if after[at] >= 0:
                before[after[at]] = at
            for one in (before[at], at):
                if one >= 0 and after[one] >= 0 and (rank := ranks.get((ids[one], ids[after[one]]))) is not None:
                    heapq.heappush(waiting, (rank, one))
        return [token for token in ids if token >= 0]


class WordTokenizer:
    """Encodes by the tokenizer file at `path`, remembering up to about `max_known` chunks of text without a blank."""

    def __init__(self, path: str, max_known: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.rules = MergeRules(vocab, model["merges"])
        self.inner = {token: i for token, i in vocab.items() if len(token) == 1}
        self.final = {token[0]: i for token, i in vocab.items() if token[1:] == suffix}
        library = Tokenizer.from_file(path)
        self.normal, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        cuts = {sign: [word for word, _ in self.cut(self.normal("a" + sign))] for sign in punctuation}
        self.signs = {sign: words[1] for sign, words in cuts.items() if words[0] == "a" and len(words) == 2}
        marks = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")")
        self.mark_ids = {mark: struct.pack("<i", i) for mark, i in marks.items()}
        self.known: dict[str, bytes] = {}
        self.max_known = max_known
        self.tokens = [""] * (max(*vocab.values(), *marks.values()) + 1)
        for token, i in chain(vocab.items(), marks.items()):
            self.tokens[i] = token

    def split(self, text: str) -> list[str]:
        """The words of a text, each byte as a letter; special marks are words of their own."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if (sign := self.signs.get(text[-1:])) and text.isascii() and text[:-1].isalpha():
            return [text[:-1].lower(), sign]
        words = []
        for k, part in enumerate(self.marks.split(text)):
            words += [part] if k % 2 else [word for word, _ in self.cut(self.normal(part))]
        return words

    def encode_word(self, word: str) -> bytes:
        """The ids of a word, whose last letter ends it."""
        ids = self.rules.merge([*map(self.inner.__getitem__, word[:-1]), self.final[word[-1]]])
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers.

        No word holds a blank, so texts are cut there and each chunk is encoded once.
        """
        if len(self.known) > self.max_known:
            self.known = {}
        known, cut = self.known, [text.replace("\n", " ").split(" ") for text in texts]
        new = {chunk: self.split(chunk) for chunk in set(chain.from_iterable(cut)) - known.keys()}
        words = set(chain.from_iterable(new.values()))
        ids = self.mark_ids | {word: known[word] for word in words if word in known and word.isascii()}
        ids |= {word: self.encode_word(word) for word in words - ids.keys()}
        known |= {chunk: b"".join(map(ids.__getitem__, own)) for chunk, own in new.items()}
        return [b"".join(map(known.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: list[int]) -> str:
        """The tokens with a blank between them, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def load(path: str) -> WordTokenizer:
    """The tokenizer at `path`, read once by each worker process."""
    return WordTokenizer(path)


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in order, about CHARS_AT_ONCE characters at a time."""
    own, size = [], 0
    for row, text in enumerate(texts, 1):
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size > CHARS_AT_ONCE or row == len(texts):
            yield row - len(own), own
            own, size = [], 0


def encode_documents(docs: DataFrame, tokenizer: str, carry: list[str] | None = None) -> DataFrame:
    """The columns `carry` of `docs` (all by default) as the struct `document`, ids, and decoded, the text they stand for.

    All executors can read the tokenizer file at path `tokenizer`.
    """
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("document"), F.col("text").cast("string").alias("text"))
    names = ["document", "ids", "decoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(tokenizer)
        for batch in batches:
            for row, texts in slices(batch["text"]):
                ids = [np.frombuffer(own, "<i4") for own in coder.encode(texts)]
                decoded = pa.array([coder.decode(own.tolist()) for own in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["document"].slice(row, len(texts)), pa.array(ids, pa.list_(pa.int32())), decoded], names)

    schema = T.StructType([rows.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema)


def text_of_ids(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizer file decodes ids to; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([load(tokenizer).decode(row.as_py() or []) for row in rows], pa.string())

    return decode(ids)
