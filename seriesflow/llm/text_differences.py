"""Exact comparison of all texts of a group by how each differs from the group's first text.

The shingles that two texts share follow from their differences to a third: those of
the third, without what either lacks, and with what both lack or both add.  Near
copies differ in little.  So whole texts move once, and only the differences go to
every block that a text is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.meetings import MEETING, dealt, in_blocks, meetings, met_pairs, smallest_linked
from seriesflow.llm.shingles import shared_shingles, shingle_hashes, text_slices
from seriesflow.llm.storage import stored

TEXTS = 512  # texts in a block
DIFFERENCES = ("group long, node long, text_key binary, copies long, first_size long, size long, lacks long, "
               "difference binary")


def text_differences(members: DataFrame, texts: DataFrame) -> DataFrame:
    """DIFFERENCES for `members` (group, node, text_key, copies), whose texts are in `texts` (node, text_key, text).

    A group is named by the node of its first text, which goes to every block of the
    group.  first_size, size and lacks count shingles: of the first text, of the own
    one, and those that only the first has.  `difference` holds the hashes of the
    shingles that only one of them has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, first = None, None
        for batch in batches:
            rows = []
            columns = [batch[name].to_pylist() for name in ("group", "block", "here", "node", "text_key", "copies")]
            for start, end, data, bounds in text_slices(batch["text"]):
                hashes, firsts = shingle_hashes(data, bounds)
                for at, (group, own, here, *same) in enumerate(zip(*(column[start:end] for column in columns))):
                    shingles = np.unique(hashes[firsts[at]:firsts[at + 1]])
                    if block != (group, own):  # the first text leads its block
                        block, first = (group, own), shingles
                    if here:
                        changed = np.setxor1d(first, shingles, assume_unique=True)
                        lacks = (len(changed) + len(first) - len(shingles)) // 2
                        rows.append((group, *same, len(first), len(shingles), lacks, changed.tobytes()))
            types = [pa.binary() if "binary" in column else pa.int64() for column in DIFFERENCES.split(", ")]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 8, types)]
            yield pa.RecordBatch.from_arrays(arrays, [column.split()[0] for column in DIFFERENCES.split(", ")])

    leads = F.col("node") == F.col("group")
    blocks = F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    placed = stored(in_blocks(members, TEXTS), "group-members")
    # Members grow with the documents, so they are never broadcast: small inputs take the same way as large ones.
    rows = texts.join(placed.hint("merge"), ["node", "text_key"]).withColumn("leads", leads).withColumn("block", F.explode(blocks))
    rows = rows.select("group", "block", "leads", (F.col("block") == F.col("own")).alias("here"), "node", "text_key", "copies", "text")
    compared = rows.repartition("group", "block").sortWithinPartitions("group", "block", F.desc("leads"), "text_key").mapInArrow(
        compare, DIFFERENCES)
    return stored(compared, "text-differences").dropDuplicates(["group", "node", "text_key"])


def similar_by_difference(differences: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside each group of DIFFERENCES.

    (a, b, near): near is the number of copies of the texts that a meeting links to
    a; b is a text that links lead to from a, maybe over others.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in meetings(batches):
            changed = meeting["difference"].to_pylist()
            shared, _ = shared_shingles(np.frombuffer(b"".join(changed), np.uint64), np.cumsum([0, *(len(x) // 8 for x in changed)]))
            size, lacks = meeting["size"].to_numpy(), meeting["lacks"].to_numpy()
            left, right = met_pairs(meeting)
            both = meeting["first_size"][0].as_py() - lacks[left] - lacks[right] + shared[left, right]
            similar = both / np.maximum(size[left] + size[right] - both, 1) >= threshold
            left, right = left[similar], right[similar]
            nodes, copies = meeting["node"].to_numpy(), meeting["copies"].to_numpy()
            near = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
            linked = near > 0
            root = smallest_linked(left, right, len(nodes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[root[linked]]), pa.array(near[linked].astype(np.int64))],
                ["a", "b", "near"])

    return dealt(differences, TEXTS).repartition(*MEETING).sortWithinPartitions(*MEETING).mapInArrow(
        compare, "a long, b long, near long")
