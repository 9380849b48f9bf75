"""Comparison of all rows of a group with each other, however large it is.

A large group is cut into blocks.  Any two of its blocks meet in one task, and
each block meets itself, so every pair of rows is compared exactly once and no
task holds more than two blocks.  Results are sums and links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.shingles import mixed, shared_shingles, text_shingles
from seriesflow.llm.storage import stored

TEXTS = 256  # texts in a block
SMALL = 32  # meetings of so many texts at most are compared together
MEETING = ["group", "low", "high"]


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (group, node, ...) with the number of blocks of their group and their own one; blocks have about `size` rows."""
    crowded = stored(rows.groupBy("group").count().where(F.col("count") > size).select(
        "group", F.ceil(F.col("count") / size).cast("int").alias("blocks")), "crowded-groups")
    return rows.join(crowded, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def dealt(rows: DataFrame, size: int) -> DataFrame:
    """Rows (group, node, ...) once for each meeting (low, high) of their block `own`; blocks have about `size` rows."""
    return in_blocks(rows, size).select(*rows.columns, "own", F.inline(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))))


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of some whole meetings at a time and where each begins (and the last ends), from batches sorted by MEETING."""
    rest = None
    for batch in chain(batches, [None]):
        parts = [x for x in (rest, batch and pa.Table.from_batches([batch])) if x is not None]
        rows = pa.concat_tables(parts).combine_chunks() if parts else None
        if rows is None or not rows.num_rows:
            continue
        keys = np.stack([rows[name].to_numpy() for name in MEETING])
        bounds = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, [len(rows)]])
        if batch is not None:  # the last meeting may go on in the next batch
            rest, bounds = rows.slice(bounds[-2]), bounds[:-1]
        yield rows.slice(0, bounds[-1]), bounds


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting of two or more, from batches sorted by MEETING."""
    for rows, bounds in whole_meetings(batches):
        for at in np.flatnonzero(np.diff(bounds) > 1):
            yield rows.slice(bounds[at], bounds[at + 1] - bounds[at])


def met_pairs(meeting: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(left, right) rows to compare: those of two blocks with each other, or those of one block."""
    own, low, high = meeting["own"].to_numpy(), meeting["low"][0].as_py(), meeting["high"][0].as_py()
    if low == high:
        return np.triu_indices(len(own), 1)
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    return np.repeat(left, len(right)), np.tile(right, len(left))


def smallest_linked(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows, the first row that links lead to."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def star_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Links (a, b) that connect the same nodes as the pairs do, at most one for each node."""
    root = smallest_linked(left, right, len(nodes))
    moved = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])


def similar_neighbours(hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(left, right) texts of the same small meeting that reach the threshold.

    `ends` has, for each text, where its meeting ends.  Each step compares all texts with
    the one that stands a step further on, so many meetings cost no more calls than one.
    """
    n = len(ends)
    seeds = mixed(np.arange(1, n + 1, dtype=np.uint64))
    text = np.repeat(np.arange(n), np.diff(firsts))
    known, at = np.unique(mixed(hashes ^ seeds[text]), return_index=True)
    at.sort()
    hashes, sizes = hashes[at], np.bincount(text[at], minlength=n)
    firsts = np.cumsum(sizes) - sizes
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    left = np.arange(n)
    for step in range(1, SMALL):
        left = left[left + step < ends[left]]
        # Texts of too different a size can't reach the threshold.
        low, high = np.minimum(sizes[left], sizes[left + step]), np.maximum(sizes[left], sizes[left + step])
        a = left[(low >= threshold * high) & (low > 0)]
        if not len(a):
            continue
        counts = sizes[a]
        pair = np.repeat(np.arange(len(a)), counts)
        own = np.arange(len(pair)) + (firsts[a] - np.cumsum(counts) + counts)[pair]
        sought = mixed(hashes[own] ^ seeds[a + step][pair])
        hit = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought
        both = np.bincount(pair, hit, len(a))
        similar = both / (sizes[a] + sizes[a + step] - both) >= threshold
        found.append((a[similar], a[similar] + step))
    return tuple(map(np.concatenate, zip(*found)))


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside each group of `texts`, which has the columns of `dealt`, copies and text.

    (a, b, near): near is the number of copies of the texts that a meeting links to
    a; b is a text that links lead to from a, maybe over others.
    """

    def links(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        near = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
        linked = near > 0
        root = smallest_linked(left, right, len(nodes))
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked]), pa.array(nodes[root[linked]]), pa.array(near[linked].astype(np.int64))],
            ["a", "b", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_meetings(batches):
            sizes = np.diff(bounds)
            # Meetings of two blocks compare only rows of different blocks.
            small = (sizes <= SMALL) & (rows["low"].to_numpy() == rows["high"].to_numpy())[bounds[:-1]]
            few = rows.filter(pa.array(np.repeat(small & (sizes > 1), sizes)))
            if few.num_rows:
                kept = sizes[small & (sizes > 1)]
                ends = np.repeat(np.cumsum(kept), kept)
                yield links(few, *similar_neighbours(*text_shingles(few["text"].combine_chunks()), ends, threshold))
            for at in np.flatnonzero(~small & (sizes > 1)):
                meeting = rows.slice(bounds[at], sizes[at])
                shared, own = shared_shingles(*text_shingles(meeting["text"].combine_chunks()))
                left, right = met_pairs(meeting)
                both = shared[left, right]
                similar = both / np.maximum(own[left] + own[right] - both, 1) >= threshold
                yield links(meeting, left[similar], right[similar])

    return texts.select(*MEETING, "own", "node", "copies", "text").sortWithinPartitions(*MEETING).mapInArrow(
        compare, "a long, b long, near long")
