"""Written stages: each stage is materialised once as a Parquet table.

Stages live under a work folder on shared storage: by default the folder the
session names in `spark.checkpoint.dir`, so every executor and every rerun
sees the same files.  A stage counts as written when its `_SUCCESS` marker
exists; a rerun then reads it instead of recomputing, and a stage that failed
half-way is simply written again.  Reading a stage back also cuts the
lineage, so a lost executor recomputes from the last written stage, not from
the raw files.
"""

from __future__ import annotations

import hashlib
from pathlib import Path
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target


# Session setting naming the work folder of one run; overrides the checkpoint folder.
WORK_DIR_CONF = "seriesflow.workDir"
COMPRESSION = "zstd"  # back-test rows take a fifth less room than by Spark's default


def shared_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """The explicit `work_dir`, else `seriesflow.workDir`, `spark.checkpoint.dir` or the warehouse."""
    if work_dir:
        return work_dir.rstrip("/")
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def _code_fingerprint() -> str:
    """Hash of this library's source, so stages of other code are never reused."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(str(path.relative_to(root)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def fingerprint(*parts: object) -> str:
    """Short stable name for inputs, parameters and the library's code.

    Pass `input_files` among the parts, so that a changed input gets new stages.
    """
    return hashlib.sha1(repr((CODE_FINGERPRINT, parts)).encode()).hexdigest()[:16]


def input_files(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the path, size and change time of every file at `paths`; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(
        F.xxhash64("path", "length", "modificationTime").alias("file"))
    return str(files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first())


def side_by_side(spark: SparkSession, builds: list[Callable], at_once: int = 4) -> list:
    """The results of `builds`, which run at the same time: model fits are many small Spark jobs that leave cores idle.

    Stages that several of them read must have been written before.
    """
    with ThreadPool(max(1, min(at_once, len(builds)))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda build: build()), builds, chunksize=1)


class StageStore:
    """Write-once Parquet stages under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS").limit(1).collect()
            return True
        except AnalysisException:
            return False

    def table(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """The stage `name`, built and written on first use."""
        if not self.exists(name):
            writer = build().write.mode("overwrite").option("compression", COMPRESSION)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def rewrite(self, name: str, df: DataFrame,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as stage `name` unconditionally and read it back."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
