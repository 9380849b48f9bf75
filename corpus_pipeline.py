"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `docs` is
what the stage before returned, written out and read again.  All stages but
the last return the columns of the documents they take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.domain_mix import mix_documents, take_by_rate
from seriesflow.llm.jaccard_join import similar_documents
from seriesflow.llm.jobs import table, tokenizer_path
from seriesflow.llm.packing import pack_documents
from seriesflow.llm.personal_data import find_personal_data, masked
from seriesflow.llm.quality_rules import judge_documents
from seriesflow.llm.storage import stored

CLEAN_TOXIC_WEIGHTS = [0.999, 0.001]


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules or come from hosts that mostly do."""
    return judge_documents(docs).where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of similar ones."""
    first = similar_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    # Both steps share one shuffle by doc_id.
    return docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place; n_chars follows the new text."""
    found = find_personal_data(docs).select("document.*", F.col("spans").alias("personal_spans"))
    text = found.withColumn("text", masked(F.col("text"), F.col("personal_spans")))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents at rates that bring toxic text to its target share."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.coalesce("toxic", F.lit(0)).alias("domain"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    return take_by_rate(mix_documents(docs, labelled, CLEAN_TOXIC_WEIGHTS), F.col("document.doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("domain mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
