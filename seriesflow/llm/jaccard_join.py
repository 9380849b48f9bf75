"""Similarity join of documents by the Jaccard similarity of their word shingles.

1. Equal texts form one node, named by their smallest doc_id.
2. Each text gets MinHash values.  Texts that agree in a band of them meet.
3. Where texts meet, their values are compared a few at a time.  A pair is
   dropped as soon as the probability that its similarity reaches the
   threshold, given the agreements so far, falls below a tolerance.
4. Texts that the pairs left connect form a group.  In each group, all texts are
   compared with each other exactly, by how they differ from the group's first
   text, and the links of each are counted (see `text_differences`).
5. Linked texts form classes.

Pairs are counted where they are found and never written out, so tables grow
with the documents; only the comparisons grow with the square of a group.

Null texts, and texts without a word, have no shingles and link to nothing.
Repeated rows count as copies.  Rows that share a doc_id share its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.meetings import MEETING, dealt, meetings, met_pairs, star_links
from seriesflow.llm.shingles import min_hashes, shingle_hashes, text_slices
from seriesflow.llm.storage import stored
from seriesflow.llm.text_differences import similar_by_difference, text_differences

BANDS, ROWS = 16, 4  # at similarity 0.8, all but 2 in 10,000 pairs agree in a band
STEP = 8  # MinHash values compared before the next decision
BLOCK = 1024  # texts of a band in a block


def least_agreements(threshold: float, tolerance: float, n: int = BANDS * ROWS, step: int = STEP) -> dict[int, int]:
    """After so many compared values, the agreements that a pair needs to stay.

    With a uniform prior on the similarity s, m agreements in k values leave a
    Beta(m + 1, k - m + 1) distribution of s, whose mass above the threshold t
    equals the probability of at most m successes in k + 1 trials of chance t.
    Values are compared by their last byte, so unequal ones agree once in 256.
    """
    t = threshold + (1 - threshold) / 256

    def reaches(m: int, k: int) -> float:
        return sum(comb(k + 1, i) * t**i * (1 - t)**(k + 1 - i) for i in range(m + 1))

    return {k: next(m for m in range(k + 1) if reaches(m, k) >= tolerance) for k in range(step, n + 1, step)}


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, bands (a hash each) and values (a byte per MinHash) of every document with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch["text"]):
                hashes, firsts = shingle_hashes(data, bounds)
                table = min_hashes(hashes, firsts, BANDS * ROWS)
                has = pa.array(np.diff(firsts) > 0)
                part = batch.select(["doc_id", "text_key"]).slice(row, end - row)
                whole = pa.array([x.tobytes() for x in table], pa.binary())
                last = pa.array([x.tobytes() for x in table.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, whole, last],
                                                 ["doc_id", "text_key", "signature", "values"]).filter(has)

    signed = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key binary, signature binary, values binary")
    bands = [F.xxhash64(F.lit(k), F.substring("signature", 4 * ROWS * k + 1, 4 * ROWS)) for k in range(BANDS)]
    return signed.select("doc_id", "text_key", F.array(*bands).alias("bands"), "values")


def likely_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray,
                 needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (left, right) of rows of `values` that stay until all values are compared."""
    agree, at = np.zeros(len(left), np.int64), 0
    for k, least in needed.items():
        agree += (values[left, at:k] == values[right, at:k]).sum(1)
        stay = agree >= least
        left, right, agree, at = left[stay], right[stay], agree[stay], k
    return left, right


def candidate_links(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (a, b) that connect all nodes which meet in a band and are not pruned."""
    needed = least_agreements(threshold, tolerance)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in meetings(batches):
            values = np.frombuffer(b"".join(meeting["values"].to_pylist()), np.uint8).reshape(len(meeting), -1)
            yield star_links(meeting["node"].to_numpy(), *likely_pairs(values, *met_pairs(meeting), needed))

    members = nodes.select(F.explode("bands").alias("group"), "node", "values")
    return dealt(members, BLOCK).repartition(*MEETING).sortWithinPartitions(*MEETING).mapInArrow(
        meet, "a long, b long").where("a != b").distinct()


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """One row per row of `docs`: doc_id, class_id and n_links.

    class_id is the smallest doc_id of the class.  n_links counts the other
    documents whose text is the same or similar.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(signatures(docs), "signatures")
    nodes = signed.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "text-nodes")
    first = signed.join(nodes.select(F.col("node").alias("doc_id"), "text_key", "node"), ["doc_id", "text_key"])
    groups = connected_components(stored(candidate_links(first, threshold, tolerance), "candidate-links"))
    members = groups.withColumnRenamed("root", "group").join(nodes, "node")
    texts = docs.select(F.col("doc_id").alias("node"), F.unhex(F.md5("text")).alias("text_key"), "text")
    links = stored(similar_by_difference(text_differences(members, texts), threshold), "similar-texts")

    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("near"))
    classes = stored(
        nodes.join(linked, "node", "left").join(connected_components(links), "node", "left").select(
            "text_key", F.coalesce("root", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")), "text-classes")
    with_words = signed.select("doc_id", "text_key").join(classes, "text_key").drop("text_key")
    without = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^ \t-\r]")).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.unionByName(without)
