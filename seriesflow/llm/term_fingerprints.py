"""Fingerprints of documents from their telling terms (I-Match with random lexicons).

Terms that are too common or too rare across the corpus are left out, by
inverse document frequency.  The distinct terms that a document keeps are
sorted, and hashed once for each of several random parts of the lexicon.  Texts that
differ in a few terms still agree in the parts that these terms are not in.
Parts come in several sizes: large ones serve short texts, small ones long texts.

Terms are told apart by SLOTS hash values, so the lexicon has a fixed size
however many terms a corpus has.  A null text counts as empty, and its
fingerprint has no part filled.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
PARTS = [(16, 16), (128, 32), (1024, 32), (8192, 32)]  # the lexicon is cut into so many parts, of which so many are used
EMPTY = "----"
LEAST = 8  # parts that a likeness rests on at least


def term_slots(text: Column) -> Column:
    """The distinct terms of a text, as slots."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")))


def fit_lexicon(docs: DataFrame, min_idf: float = 4.6, max_idf: float = 12.0) -> Column:
    """Bits, 64 to a number, that tell which slots lie in the band; idf is ln(documents / documents with the term)."""
    n = docs.count()
    idf = F.log(F.lit(float(max(n, 1))) / F.col("documents"))
    kept = docs.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").agg(
        F.count("*").alias("documents")).where(idf.between(min_idf, max_idf))
    words = dict(kept.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).collect())
    return F.lit([words.get(i, 0) for i in range(SLOTS // 64)]).cast("array<bigint>")


def part_terms(terms: str, level: int) -> Column:
    """(part, slot) of the terms that lie in a used part of this size."""
    cuts, used = PARTS[level]
    placed = F.transform(terms, lambda slot: F.struct(
        F.pmod(F.xxhash64(slot, F.lit(level)), F.lit(cuts)).alias("part"), slot.alias("slot")))
    return F.filter(placed, lambda x: x["part"] < used)


def part_hashes(placed: str, used: int) -> Column:
    """A short hash of the terms of each used part."""

    def one(k: Column) -> Column:
        terms = F.filter(placed, lambda x: x["part"] == k)
        short = F.right(F.concat(F.lit("000"), F.hex(F.xxhash64(terms))), F.lit(4))
        return F.when(F.size(terms) == 0, EMPTY).otherwise(short)

    return F.transform(F.sequence(F.lit(0), F.lit(used - 1)), one)


def with_fingerprint(rows: DataFrame, text: Column, lexicon: Column, name: str) -> DataFrame:
    """Add the array column `name`: a short hash for each part, EMPTY where a text has no term in it."""
    kept, parts = f"{name}_terms", [f"{name}_part{level}" for level in range(len(PARTS))]
    rows = rows.withColumn(kept, term_slots(text))
    rows = rows.withColumn(kept, F.array_sort(F.filter(
        kept, lambda slot: F.getbit(F.get(lexicon, F.shiftright(slot, 6)), slot.bitwiseAND(63)) == 1)))
    rows = rows.withColumns({part: part_terms(kept, level) for level, part in enumerate(parts)})
    hashes = F.concat(*(part_hashes(part, used) for part, (_, used) in zip(parts, PARTS)))
    return rows.withColumn(name, hashes).drop(kept, *parts)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each size of parts: those in which both agree, of those that either
    has filled.  The best size counts.  Equal fingerprints give 1.
    """
    shares, at = [], 1
    for _, used in PARTS:
        both = F.arrays_zip(F.slice(left, at, used).alias("left"), F.slice(right, at, used).alias("right"))
        filled = F.filter(both, lambda x: (x["left"] != EMPTY) | (x["right"] != EMPTY))
        shares.append(F.size(F.filter(filled, lambda x: x["left"] == x["right"])) / F.greatest(F.size(filled), F.lit(LEAST)))
        at += used
    return F.when(left == right, 1.0).otherwise(F.greatest(*shares))
