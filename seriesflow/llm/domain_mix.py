"""Mixing of documents so that the tokens of each domain match target weights.

A document need not belong to one domain: a classifier, trained on a table of
labelled documents, gives the probability of each.  The mix is a rate per
document, at least 0, and the expected tokens of a domain are the sum of rate
times words times probability.  Projected gradient steps move the rates from
1 until these totals match the targets in least squares.

A null text counts as empty: it has no tokens, and its rate follows from its
probabilities like any other.  Repeated rows get the same rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

BREAKS = r"[ \t-\r.,;:!?]+"


def with_terms(rows: DataFrame) -> DataFrame:
    """Add n_tokens, the words in the column text, and the list `terms` of the distinct ones."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BREAKS), "")
    return rows.withColumn("words", words).withColumns({
        "n_tokens": F.size("words").cast("long"), "terms": F.array_distinct("words")}).drop("words")


def telling_terms(labelled: DataFrame, domains: int, count: int, min_documents: int = 5) -> list[list[str]]:
    """For each domain, the `count` terms whose share of documents is highest there against the others."""
    own = [F.sum((F.col("domain") == domain).cast("long")).alias(f"own{domain}") for domain in range(domains)]
    size = labelled.agg(F.count("*").alias("all"), *own).first()
    seen = stored(labelled.select("domain", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("all"), *own).where(F.col("all") >= min_documents), "term-domains")

    def best(domain: int) -> list[str]:
        inside, total = F.col(f"own{domain}"), size[f"own{domain}"] or 0
        odds = ((inside + 0.5) / (total + 1)) / ((F.col("all") - inside + 0.5) / (size["all"] - total + 1))
        rows = seen.where(inside >= min_documents).orderBy(odds.desc(), "term").limit(count).collect()
        return [row["term"] for row in rows]

    return [best(domain) for domain in range(domains)]


@dataclass(frozen=True)
class DomainModel:
    """Probabilities of domains from their telling terms and the look of a text."""

    terms: list[list[str]]
    model: LogisticRegressionModel | None = None

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add the vector `features` to rows that have text, terms and n_tokens."""

        def among(terms: str, wanted: list[str]) -> Column:
            return F.array_intersect(terms, F.array(*map(F.lit, wanted)).cast("array<string>"))

        # One pass over a text's terms leaves few to look up by domain.
        rows = rows.withColumn("telling", among("terms", sorted(set().union(*self.terms))))
        shares = [F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>!]")), F.size("terms")]
        return rows.withColumn("features", array_to_vector(F.array(
            *(F.log1p(F.size(among("telling", own))) for own in self.terms),
            *(F.log((n + 1.0) / (F.col("n_tokens") + 1.0)) for n in shares))))

    def score(self, rows: DataFrame) -> DataFrame:
        """Keep the column document; add n_tokens and the array `domains`."""
        rows, size = with_terms(rows), len(self.terms)
        if self.model is None:
            return rows.select("document", "n_tokens", F.array_repeat(F.lit(1.0 / size), size).alias("domains"))
        found = self.model.transform(self.with_features(rows)).withColumn(
            "domains", vector_to_array("probability"))
        return found.select("document", "n_tokens", F.array(
            *(F.coalesce(F.get("domains", F.lit(k)), F.lit(0.0)) for k in range(size))).alias("domains"))


def fit_domains(labelled: DataFrame, domains: int, max_rows: int = 20_000, terms: int = 100) -> DomainModel:
    """Learn from the columns doc_id, text and domain (0, 1, ...) of at most about `max_rows` rows.

    The rows are chosen by a hash of their doc_id: reruns learn the same, and
    where `labelled` is a join on doc_id, only chosen texts are shuffled for it.
    Rows without a domain are left out.
    Without rows of two domains there is nothing to learn, and all domains are
    taken as equally likely.
    """
    labelled = labelled.where(F.col("domain").isNotNull())
    share = min(max_rows / max(labelled.count(), 1), 1.0)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    rows = stored(with_terms(chosen.select("text", "domain")), "labelled-texts")
    if rows.select("domain").distinct().count() < 2:
        return DomainModel([[]] * domains)
    model = DomainModel(telling_terms(rows, domains, terms))
    fitted = LogisticRegression(labelCol="domain", family="multinomial", regParam=0.001, maxIter=50).fit(
        model.with_features(rows).select("domain", "features"))
    return DomainModel(model.terms, fitted)


def rate_column(multipliers: np.ndarray) -> Column:
    """The rate 1 + (probabilities x multipliers), not below 0."""
    total = sum((F.col("domains")[k] * float(m) for k, m in enumerate(multipliers)), F.lit(1.0))
    return F.greatest(total, F.lit(0.0))


def fit_rates(rows: DataFrame, weights: list[float], tolerance: float = 1e-4, max_steps: int = 50,
              least_kept: float = 0.5) -> np.ndarray:
    """The multipliers of `rate_column` whose expected totals match `weights`.

    The domain of the largest weight is to keep the tokens it has, and the others
    follow in proportion: rates above 1 raise a domain that is short.  Where that would
    leave less than the share `least_kept` of all tokens, the mix has this share, and the
    largest domain is raised too.  Targets that no rates reach are an error.  Each step is one aggregation over `rows`: it
    gives the totals at the current rates, and how they answer to each multiplier.
    A gradient step scaled by that answer moves all rates at once; projecting
    them onto 0 and above is part of the rate itself.
    """
    size, weights = len(weights), np.array(weights) / sum(weights)
    multipliers, target = np.zeros(size), None
    for _ in range(max_steps):
        rate = rate_column(multipliers)
        tokens = [F.col("n_tokens") * F.col("domains")[k] for k in range(size)]
        open_rate = F.when(rate > 0, 1.0).otherwise(0.0)
        got = rows.agg(
            F.array(*(F.sum(x * rate) for x in tokens)).alias("totals"),
            F.array(*(F.sum(x * F.col("domains")[k] * open_rate) for x in tokens for k in range(size))).alias("answers"),
        ).first()
        totals = np.array([x or 0.0 for x in got["totals"]])
        if target is None:
            largest = weights.argmax()
            target = weights * max(totals[largest] / weights[largest], least_kept * totals.sum())
        gap = target - totals
        if np.abs(gap).max() <= tolerance * max(target.sum(), 1):
            return multipliers
        answers = np.array([x or 0.0 for x in got["answers"]]).reshape(size, size)
        multipliers = multipliers + np.linalg.lstsq(
            answers + 1e-6 * np.trace(answers) * np.eye(size), gap, rcond=None)[0]
    shares = (totals / max(totals.sum(), 1)).round(4).tolist()
    raise ValueError(f"No rates found that give the domains the shares {weights.tolist()} of all tokens; reached {shares}")


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: list[float],
                  carry: list[str] | None = None) -> DataFrame:
    """One row per document: the struct `document` of the columns `carry`, n_tokens, domains and rate."""
    model = fit_domains(labelled, len(weights))
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("document"),
                       docs["text"].cast("string").alias("text"))
    scored = stored(model.score(rows), "document-domains")
    multipliers = np.zeros(len(weights)) if model.model is None else fit_rates(scored, weights)
    return scored.withColumn("rate", rate_column(multipliers))


def take_by_rate(mixed: DataFrame, key: Column) -> DataFrame:
    """The documents of `mixed`, each as often as its rate says.

    The whole part of a rate gives sure copies; the rest is the chance of one
    more, drawn from a hash of `key`, so that reruns take the same documents.
    """
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return mixed.where(copies > 0).select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")
