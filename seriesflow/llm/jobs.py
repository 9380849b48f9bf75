"""Runnable jobs over a folder of corpus tables: each takes (spark, data_dir).

`data_dir` holds documents, labels and pages as `<name>.parquet`.  The jobs
reduce what the operators give to ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.domain_mix import mix_documents
from seriesflow.llm.jaccard_join import similar_documents
from seriesflow.llm.packing import pack_documents
from seriesflow.llm.page_text import visible_text
from seriesflow.llm.passages import repeated_passages
from seriesflow.llm.personal_data import KINDS, find_personal_data, spans_text
from seriesflow.llm.quality_model import fit_densities, score_column, text_statistics
from seriesflow.llm.quality_rules import judge_documents
from seriesflow.llm.storage import stored
from seriesflow.llm.url_rules import UrlRule, judge_urls
from seriesflow.llm.whitening import whitened_components
from seriesflow.llm.word_tokens import encode_documents

URL_RULES = [
    UrlRule("org", "/", allow=True),
    UrlRule("example.org", "/es/", allow=False),
    UrlRule("example.org", "/en/1", allow=False),
    UrlRule("com", "/fr/", allow=True),
    UrlRule("com", "/de/", allow=False),
]

# Target shares of the tokens of clean, low-quality and toxic documents.
DOMAIN_WEIGHTS = [0.94, 0.05, 0.01]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file (by default the byte-level one) in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the basic rules, and whether it is kept."""
    judged = judge_documents(table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host", "failure_rate")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 ids."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its links."""
    return similar_documents(table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page, with the rule that gave it."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality; a third of the ids is held out from learning."""
    scored = stored(text_statistics(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "statistics"), "text-statistics").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1)
    labels = table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    known = scored.where(~F.col("held_out")).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return scored.select("doc_id", "held_out", score_column("statistics", fit_densities(known)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of labelled documents with their domain: 0 clean, 1 of low quality, 2 toxic."""
    labels = table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0).alias("domain"))
    return table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that the domains' tokens match DOMAIN_WEIGHTS."""
    mixed = mix_documents(table(spark, data_dir, "documents"), labelled_domains(spark, data_dir),
                          DOMAIN_WEIGHTS, carry=["doc_id"])
    return mixed.select("document.doc_id", "n_tokens", "domains", "rate")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest by format, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"), carry=["doc_id"]).withColumn("kinds", F.col("base.kind"))
    return found.select(
        "document.doc_id",
        *((F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents hold, and where each stands first."""
    return repeated_passages(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, data_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document by the vocabulary with word ends, and of the text they decode to."""
    encoded = encode_documents(table(spark, data_dir, "documents"), tokenizer_path(name="word_bpe_49k.json"), ["doc_id"])
    return encoded.select(
        "document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four whitened components of most variance of every embedding."""
    found = whitened_components(table(spark, data_dir, "embeddings"), "embedding", carry=["vec_id"])
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
