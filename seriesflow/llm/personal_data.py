"""Personal data in texts: fixed formats, and what stands where they stand.

Four kinds have a format of their own: email addresses, IP addresses, payment
cards and phone numbers.  The spans that match are the seeds of a search for
identifiers in other formats.  The two words before a seed form a pattern.  Patterns and
the identifiers that follow them make up a graph, on which trust spreads from the seeds:
a pattern is as good as the identifiers behind it, and an identifier as good as
its patterns.  Patterns that end up trusted mark whatever identifier follows them.

A null text counts as empty.  Positions are in code points, with the end
exclusive.  Repeated rows give the same spans, and count once in the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]

# Written so that no start or repetition is tried twice: long runs stay linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # a text without it has no such span
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
IDENTIFIER = r"[^ \t-\r]*[0-9@][^ \t-\r]*"  # what a trusted pattern may mark: a word with a digit or an @
EDGES = r"^[\p{Punct}&&[^+@#]]+|[\p{Punct}&&[^@#]]+$"  # punctuation around a word, not part of it


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, 2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: Column, valid) -> Column:
    """Spans of the matches of `pattern` that pass `valid`, in order.

    The text between matches comes from a split at the same pattern, so the
    position of each match is the length of all that stands before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("found"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        own = F.array(F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["found"].isNotNull() & valid(x["found"]), F.concat(
            so_far["spans"], own)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(steps, start, step, lambda total: total["spans"])


def format_spans(text: Column) -> Column:
    """Spans of all KINDS in `text`, by kind as listed and then by start."""
    none = F.array().cast(SPANS)
    return F.concat(*(
        F.when(text.contains(NEEDS[kind]) & text.rlike("[0-9]" if kind != "email" else "@"),
               matches(text, FORMATS[kind], F.lit(kind), lambda found, kind=kind: is_valid(kind, found))).otherwise(none)
        for kind in KINDS))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def mentions(rows: DataFrame) -> DataFrame:
    """Everything that looks like an identifier, with the two words before it.

    From the columns row, text and spans: row, kind (null if no format fits),
    start, end, context and value.  A value is known by its hash.
    """
    words = matches(F.col("text"), IDENTIFIER, F.lit(None).cast("string"), lambda found: F.lit(True))
    loose = F.filter(words, lambda word: ~overlaps(word, F.col("spans")))
    each = rows.select("row", "text", F.explode(F.concat("spans", loose)).alias("span"))
    value = F.expr("substring(text, cast(span.start as int) + 1, cast(span.end - span.start as int))")
    before = F.expr("substring(text, greatest(cast(span.start as int) - 80, 0) + 1, least(cast(span.start as int), 80))")
    context = F.lower(F.regexp_extract(before, r"([^ \t-\r]+[ \t-\r]+[^ \t-\r]+)[ \t-\r]*$", 1))
    lead = F.length(value) - F.length(F.regexp_replace(value, EDGES.split("|")[0], ""))
    core = F.regexp_replace(value, EDGES, "")
    loose_start = F.col("span.start") + lead
    return each.select(
        "row", F.col("span.kind").alias("kind"),
        F.when(F.col("span.kind").isNull(), loose_start).otherwise(F.col("span.start")).alias("start"),
        F.when(F.col("span.kind").isNull(), loose_start + F.length(core)).otherwise(F.col("span.end")).alias("end"),
        F.regexp_replace(context, "[ \t-\r]+", " ").alias("context"), F.xxhash64(core).alias("value"),
    ).where("end > start")


def trusted_patterns(found: DataFrame, rounds: int, min_seeds: int, min_trust: float) -> DataFrame:
    """(context, kind) of the patterns that identifiers of a kind follow.

    `found` comes from mentions().  A pattern needs `min_seeds` different
    seeds.  Its trust is the mean trust of its identifiers, one of them taken as
    wrong; that of an identifier is the best of its patterns, or 1 for seeds.
    """
    edges = found.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("seed"))
    patterns = edges.where("seed is not null").groupBy("context", F.col("seed").alias("kind")).agg(
        F.count("*").alias("seeds")).where(F.col("seeds") >= min_seeds)
    edges = stored(edges.join(patterns, "context"), "pattern-identifiers")
    own = (F.col("seed") == F.col("kind")).cast("double")
    edges = edges.withColumn("trust", F.coalesce(own, F.lit(0.0)))
    for _ in range(rounds):
        patterns = edges.groupBy("context", "kind").agg((F.sum("trust") / (F.count("*") + 1)).alias("pattern_trust"))
        scored = edges.drop("pattern_trust").join(patterns, ["context", "kind"])
        values = scored.where("seed is null").groupBy("value", "kind").agg(F.max("pattern_trust").alias("value_trust"))
        edges = stored(scored.join(values, ["value", "kind"], "left").withColumn(
            "trust", F.when(F.col("seed").isNull(), F.col("value_trust")).otherwise(F.coalesce(own, F.lit(0.0))))
            .drop("value_trust"), "pattern-identifiers")
    return edges.groupBy("context", "kind").agg(F.max("pattern_trust").alias("trust")).where(
        F.col("trust") >= min_trust).groupBy("context").agg(F.max_by("kind", "trust").alias("kind"))


def find_personal_data(docs: DataFrame, carry: list[str] | None = None, rounds: int = 3, min_seeds: int = 3,
                       min_trust: float = 0.5) -> DataFrame:
    """One row per row of `docs`: `document` (the columns `carry`), `base` and `spans`.

    `base` has the spans by format, `spans` also those found by their context.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("document"),
                       docs["text"].cast("string").alias("text"))
    based = stored(rows.select("document", format_spans(text).alias("base"), F.when(
        text.rlike("[0-9@]"), F.col("text")).alias("text")).withColumn("row", F.expr("uuid()")), "format-spans")
    found = stored(mentions(based.where("text is not null").select("row", "text", F.col("base").alias("spans"))),
                   "identifier-mentions")
    patterns = trusted_patterns(found, rounds, min_seeds, min_trust)
    extra = found.where("kind is null").drop("kind").join(patterns, "context").groupBy("row").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("extra"))
    order = F.array(*map(F.lit, KINDS))
    spans = F.concat("base", F.coalesce(F.col("extra").cast(SPANS), F.array().cast(SPANS)))
    # What is found grows with the documents, so it is never broadcast.
    return based.join(extra.hint("merge"), "row", "left").select("document", "base", F.transform(F.array_sort(F.transform(
        spans, lambda x: F.struct(F.array_position(order, x["kind"]).alias("rank"), x["start"].alias("start"),
                                  x["end"].alias("end"), x["kind"].alias("kind")))),
        lambda x: F.struct(
            x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets; spans that overlap become one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    by_start = F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.upper(x["kind"]).alias("kind"))))

    def step(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"].cast("int") + 1, (x["start"] - done["at"]).cast("int"))
        new = F.concat(done["text"], before, F.lit("["), x["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, start, step, lambda done: F.concat(done["text"], F.substring(
            text, done["at"].cast("int") + 1, F.length(text)))))
