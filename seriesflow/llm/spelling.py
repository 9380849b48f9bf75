"""Groups of words that are one slip of the pen apart.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The common start and the common end of such words together cover the
longer one but for one character.  A word's form is its most frequent near word,
if that is frequent enough to be what was meant; a form can have a form itself.

Near words share the first half of the shorter one or its last half.  So words meet
by their halves, and blocks of them are compared as matrices of characters, each
with each.  A crowded half is cut into blocks that meet in pairs, which bounds a
task's memory.

Null words are dropped, and every other row counts as one occurrence of its word.
Other columns play no part.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.meetings import MEETING, dealt, meetings
from seriesflow.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK = 1024  # words in a block
NEAR = "word string, near string, near_n long, n_near long"


def letter_runs(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """(doc_id, word): the runs of Latin letters, A to Z in lower case, that have at least `min_chars` letters."""
    text = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def characters(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, padded behind and padded in front."""
    start = np.frombuffer("".join(word.ljust(width, "\0") for word in words).encode("utf-32-le"), np.uint32)
    end = np.frombuffer("".join(word.rjust(width, "\0") for word in words).encode("utf-32-le"), np.uint32)
    return start.reshape(-1, width).T, end.reshape(-1, width).T[::-1]


def common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many characters each left and each right word have in common before the first difference."""
    equal = np.ones((left.shape[1], right.shape[1]), bool)
    n = np.zeros(equal.shape, np.int32)
    for a, b in zip(left, right):
        equal &= a[:, None] == b
        if not equal.any():
            break
        n += equal
    return n


def near_tile(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Whether each word of one block is near each of another, where the block's half is the first they share."""
    a, b = left["node"].to_pylist(), right["node"].to_pylist()
    long_a, long_b = np.array([*map(len, a)])[:, None], np.array([*map(len, b)])
    width = int(max(long_a.max(), long_b.max()))
    (start_a, end_a), (start_b, end_b) = characters(a, width), characters(b, width)
    longer, shorter = np.maximum(long_a, long_b), np.minimum(long_a, long_b)
    start = np.minimum(common(start_a, start_b), shorter)
    end = np.minimum(common(end_a, end_b), shorter)
    near = (start + end >= longer - 1) & (longer - shorter <= 1) & ((start < longer) | (longer > shorter))
    size, last = left["size"].to_numpy()[:, None], left["last"].to_numpy()[:, None]
    same = (size == right["size"].to_numpy()) & (last == right["last"].to_numpy())
    return near & same & (shorter == size) & (last == (start < size // 2))


def near_words(words: DataFrame) -> DataFrame:
    """NEAR for each of the distinct `words` (word, n) that has near words: how many, and the most frequent.

    Of equally frequent ones it is the smallest by code points.
    """

    def best(rows: pa.Table, others: pa.Table, near: np.ndarray) -> pa.RecordBatch:
        n_near = near.sum(1)
        found = np.flatnonzero(n_near)
        first = pa.array(near[found].argmax(1))  # the others come in order of preference
        return pa.RecordBatch.from_arrays(
            [rows["node"].take(pa.array(found)).combine_chunks(), others["node"].take(first).combine_chunks(),
             others["n"].take(first).combine_chunks(), pa.array(n_near[found])], ["word", "near", "near_n", "n_near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in meetings(batches):
            own, low, high = meeting["own"].to_numpy(), meeting["low"][0].as_py(), meeting["high"][0].as_py()
            left, right = meeting.filter(pa.array(own == low)), meeting.filter(pa.array(own == high))
            if len(left) and len(right):
                near = near_tile(left, right)
                yield best(left, right, near)
                if low != high:
                    yield best(right, left, near.T)

    length = F.length("word")
    halves = F.explode(F.array(*(
        F.struct(size.alias("size"), F.lit(last).alias("last"), half.alias("half"))
        for size in (length, length - 1)
        for last, half in ((False, F.left("word", F.floor(size / 2))), (True, F.right("word", F.ceil(size / 2)))))))
    members = words.select(F.col("word").alias("node"), "n", halves.alias("part")).select(
        F.xxhash64("part.size", "part.last", "part.half").alias("group"), "node", "n", "part.size", "part.last")
    found = dealt(members, BLOCK).repartition(*MEETING).sortWithinPartitions(*MEETING, F.desc("n"), "node").mapInArrow(
        compare, NEAR)
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(first.alias("first"), F.sum("n_near").alias("n_near")).select(
        "word", "first.near", (-F.col("first.order")).alias("near_n"), "n_near")


def last_forms(links: DataFrame) -> DataFrame:
    """Where following forms ends, for (word, form) rows without circles.

    Each round doubles the length of the followed way.
    """
    roots = links.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each distinct word in the column word.

    Words need `min_chars` characters and `min_count` occurrences.  A form occurs at
    least `ratio` times as often as the word, and `ratio` is above 1.
    """
    words = stored(occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count), "word-counts")
    likely = F.col("near_n") >= ratio * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(likely, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("near_n")).alias("form_n")), "word-forms")
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
