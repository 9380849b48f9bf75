"""Quality rules for documents, carried over to the hosts they come from.

Every document is held against simple rules.  The failures are then summed by
host, and each host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to them, so that a host with three documents is not
judged by those three alone.  Documents of hosts that mostly deliver failing
documents are rejected with the failing ones.

A null text counts as empty and fails.  A document without a host is judged
by its own text only.  Repeated rows are judged, and counted, each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored
from seriesflow.llm.text_counts import COUNTS, with_text_counts


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20  # words in repeated windows, of all words
    max_symbol_percent: int = 10  # symbols, of all characters in words
    max_host_rate: float = 0.5  # shrunk failure rate above which a host is rejected

    def base_failed(self) -> Column:
        return ((F.col("n_words") < self.min_words)
                | (100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col("n_words")))

    def failed(self) -> Column:
        return self.base_failed() | (100 * F.col("n_symbols") > self.max_symbol_percent * F.col("word_chars"))


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the prior.

    `judged` has the columns host and failed.  The prior's mean is the rate of
    all documents; its weight comes from how much the hosts' rates vary beyond
    what chance gives for their document counts (method of moments).
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    hosts = stored(hosts, "hosts")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_documents").alias("n"), F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_documents")).alias("squares")).first()
    n, mean = total["n"] or 1, (total["failed"] or 0) / (total["n"] or 1)
    chance = total["hosts"] / n
    spread = (total["squares"] or 0) / n - mean * mean
    binomial = mean * (1 - mean)
    share = (spread / binomial - chance) / (1 - chance) if binomial > 0 and chance < 1 else 0.0
    weight = 1 / min(max(share, 1e-4), 0.99) - 1  # as many documents as the prior counts for
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_documents") + weight))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source",
                    carry: list[str] | None = None) -> DataFrame:
    """One row per document: its counts, base_failed, failure_rate and kept.

    The columns `carry` of `docs` (all if None) come back as the struct
    `document`, whatever their names.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("document"),
                       docs["text"].alias("text"), docs[host].cast("string").alias("host"))
    judged = stored(with_text_counts(rows).select("document", "host", *COUNTS).withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}), "judged-documents")
    rates = host_rates(judged).select("host", "failure_rate")
    return judged.join(rates, "host", "left").withColumn(
        "kept", ~F.col("failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= rules.max_host_rate))
