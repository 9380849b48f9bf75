"""Passages that repeat across documents, word for word or nearly.

Paragraphs (the lines of a text) and the sentences in them are compared; a
short sentence or line is joined with short ones after it.  Equal pieces count as one
content.  Contents whose MinHash values agree in a band form groups.  In each group,
all are compared exactly by the Jaccard similarity of their shingles, and form
clusters by connected components.  What repeats side by side in a document
is one passage.  The first document keeps it; in the others it can go.

Null and empty texts have no passages.  Repeated rows share a doc_id and so
don't count as a repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.meetings import MEETING, TEXTS, dealt, similar_texts
from seriesflow.llm.shingles import ODD, min_hashes, mixed, shingle_hashes, text_slices
from seriesflow.llm.storage import stored

# Up to a stop that white space follows, or to the end of the line.
SENTENCE = re.compile(r"\S[^.!?\n]*(?:[.!?](?!\s)[^.!?\n]*)*[.!?]?")
OTHER_SPACE = re.compile(r"[^\S\t-\r ]")  # white space that shingles don't part words at
MIN_WORDS = 5  # shorter sentences are joined with their neighbours
BAND_ROWS = 4  # MinHash values in a band
PIECES = "doc_id long, start long, end long, first_word long, end_word long, content long"


def tuned_bands(threshold: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands of `rows` MinHash values that let a pair at the threshold meet with probability `recall`."""
    return next(b for b in count(1) if 1 - (1 - threshold**rows) ** b >= recall)


def shortest_near(threshold: float, words: int = 5) -> int:
    """The fewest words of a piece that can reach the threshold with a different one.

    A piece of n shingles and one that lacks a word at an end have similarity (n - 1) / n; the shorter one counts.
    """
    return next(n for n in count(2) if (n - 1) / n >= threshold) - 1 + words - 1


def joined_sentences(text: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each sentence, the last one of its piece; `before` and `after` count the words up to its start and end.

    A sentence under MIN_WORDS words is joined with as many short ones after it as it
    takes, from each of them anew.  So equal runs of short lines give equal pieces, whatever
    stands before them.
    """
    last = np.arange(len(text))
    short = after - before < MIN_WORDS
    for _ in range(MIN_WORDS - 1):
        following = np.minimum(last + 1, len(text) - 1)
        grows = (after[last] - before < MIN_WORDS) & short[following] & (text[following] == text)
        last = np.where(grows, following, last)
    return last


def cut(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, places, shingles, first shingles) of the paragraphs and sentences of some texts.

    A place has start, end, first word and end word in its text.  Pieces overlap, so the
    texts are hashed as one: a piece of n words has the n - 4 shingles from its first one on.
    """
    whole = OTHER_SPACE.sub(" ", "\n".join(texts))
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    space = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13))])
    words = np.concatenate([[0], np.cumsum(space[:-1] & ~space[1:])])  # that begin before a position
    begins = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    start, end = np.array([found.span() for found in SENTENCE.finditer(whole)], np.int64).reshape(-1, 2).T
    text = np.searchsorted(begins, start, "right") - 1
    line = np.searchsorted(np.flatnonzero(codes == 10), start)
    opens = np.flatnonzero(np.diff(line, prepend=-1))
    first = np.concatenate([opens, np.arange(len(start))])
    last = np.concatenate([np.append(opens[1:], len(start))[:len(opens)] - 1, joined_sentences(text, words[start], words[end])])
    start, end = start[first], end[last]
    once = np.unique(start * (len(whole) + 1) + end, return_index=True)[1]
    once = once[(words[end] - words[start])[once] >= MIN_WORDS]
    start, end, text = start[once], end[once], text[first][once]
    data = np.frombuffer(whole.encode(), np.uint8)
    places = np.stack([start - begins[text], end - begins[text], *(words[[start, end]] - words[begins[text]])])
    return text, places, shingle_hashes(data, np.array([0, len(data)]))[0], words[start]


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray, np.ndarray]]:
    """(places, contents, shingles, first shingles) of the pieces of some texts at a time; places are columns, doc_id first."""
    for batch in batches:
        for row, stop, _, _ in text_slices(batch["text"]):
            part = batch.slice(row, stop - row)
            text, places, hashes, firsts = cut([text or "" for text in part["text"].to_pylist()])
            # The sum of a piece's shingles, each times 1, 3, 5 and so on, from sums over all texts.
            order = 2 * np.arange(len(hashes), dtype=np.uint64)
            plain, ordered = (np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (hashes, hashes * order))
            ends = firsts + places[3] - places[2] - 4
            contents = ordered[ends] - ordered[firsts] - (2 * firsts - 1).astype(np.uint64) * (plain[ends] - plain[firsts])
            yield [part["doc_id"].take(pa.array(text)), *map(pa.array, places)], contents.view(np.int64), hashes, firsts


def text_pieces(docs: DataFrame) -> DataFrame:
    """PIECES of all texts, with positions in code points and in words."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, contents, _, _ in cut_texts(batches):
            yield pa.RecordBatch.from_arrays([*places, pa.array(contents)], [x.split()[0] for x in PIECES.split(", ")])

    return docs.mapInArrow(pieces, PIECES)


def band_links(docs: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Links (a, b) from each content to the smallest one of each band it lies in.

    The texts are cut a second time for this: that is cheaper than to store the bands of
    all pieces, of which few meet another.
    """
    shortest = shortest_near(threshold) - 4  # in shingles of five words

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, contents, hashes, firsts in cut_texts(batches):
            sizes = places[4].to_numpy() - places[3].to_numpy() - 4
            own = np.unique(contents, return_index=True)[1]
            own = own[sizes[own] >= shortest]
            bounds = np.concatenate([[0], np.cumsum(sizes[own])])
            shingles = hashes[np.arange(bounds[-1]) + np.repeat(firsts[own] - bounds[:-1], sizes[own])]
            values = min_hashes(shingles, bounds, bands * BAND_ROWS, bits=64).reshape(len(own), bands, BAND_ROWS)
            groups = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(own), bands))
            for row in range(BAND_ROWS):
                groups = mixed(groups * ODD + values[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups.ravel().view(np.int64)), pa.array(np.repeat(contents[own], bands))], ["band", "a"])

    met = docs.mapInArrow(members, "band long, a long").withColumn("b", F.min("a").over(Window.partitionBy("band")))
    return met.where("a != b").select("a", "b").distinct()


def near_contents(docs: DataFrame, pieces: DataFrame, contents: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Links (a, b) that connect all contents which meet in a band and reach the threshold."""
    groups = stored(connected_components(stored(band_links(docs, threshold, bands), "met-contents")).select(
        F.col("node").alias("content"), F.col("root").alias("group")), "content-groups")
    firsts = stored(contents.join(groups, "content").select("content", F.col("first_doc").alias("doc_id")), "met-documents")
    places = stored(pieces.join(firsts, ["content", "doc_id"]).groupBy("content", "doc_id").agg(
        F.min(F.struct("start", "end")).alias("at")).select("content", "doc_id", "at.*"), "met-places")
    texts = stored(docs.join(places, "doc_id").select(F.col("content").alias("node"), F.substring(
        "text", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int")).alias("text")), "met-texts")
    members = dealt(groups.select("group", F.col("content").alias("node"), F.lit(1).alias("copies")), TEXTS)
    return similar_texts(members.join(texts, "node").repartition(*MEETING), threshold).select("a", "b")


def repeated_contents(contents: DataFrame, near: DataFrame) -> DataFrame:
    """(content, first_doc) of the contents that several documents hold, as such or nearly."""
    roots = stored(connected_components(near).select(F.col("node").alias("content"), "root"), "content-clusters")
    linked = stored(contents.join(roots, "content").select("content", "root", "first_doc", "last_doc"), "linked-contents")
    clusters = linked.groupBy("root").agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
    alone = contents.where("first_doc < last_doc").join(roots, "content", "left_anti")
    return alone.select("content", "first_doc").unionByName(
        linked.select("content", "root").join(clusters.where("first_doc < last_doc"), "root").select("content", "first_doc"))


def repeated_passages(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, min_words: int = 20,
                      max_gap: int = 60) -> DataFrame:
    """One row per passage of at least `min_words` words that other documents hold too.

    doc_id, start, end (code points, end exclusive), n_words, removable (false
    where it stands first), first_doc_id (where that is).  Repeated pieces at most `max_gap`
    characters apart form one passage.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(text_pieces(docs), "text-pieces")
    contents = stored(pieces.groupBy("content").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")), "contents")
    near = stored(near_contents(docs, pieces, contents, threshold, tuned_bands(threshold, recall)), "near-contents")
    repeated = stored(repeated_contents(contents, near), "repeated-contents")
    found = pieces.join(repeated, "content").withColumn("removable", F.col("doc_id") != F.col("first_doc"))
    own = Window.partitionBy("doc_id", "removable").orderBy("start", F.desc("end"))
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    # Pieces overlap, and repeated rows repeat them: each word counts once.
    counted = F.greatest("first_word", F.coalesce(F.max("end_word").over(earlier), F.lit(0)))
    runs = found.withColumns({
        "new": F.coalesce(F.col("start") > F.max("end").over(earlier) + max_gap, F.lit(True)).cast("int"),
        "words": F.greatest(F.col("end_word") - counted, F.lit(0)),
    }).withColumn("run", F.sum("new").over(own))
    return runs.groupBy("doc_id", "removable", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.min("first_doc").alias("first_doc_id"),
    ).where(F.col("n_words") >= min_words).drop("run")
