"""Counts of words, symbols and repetition in a text, as Spark expressions.

A word is a run of characters other than ASCII white space.  A null text
counts as an empty one, which gives 0 everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words in the windows whose repetition is counted

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def with_text_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns named in COUNTS to `rows`, and the list `words`.

    n_lines counts the lines that hold a word, n_dup_lines those equal to an
    earlier one.  n_repeat_words counts the words that lie in a window of
    WINDOW words which the text holds at least twice.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumns({
        "words": F.array_remove(F.split(whole, r"[ \t-\r]+"), ""),
        "lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    })
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "word_hashes": F.transform("words", lambda word: F.xxhash64(word)),
    }).drop("lines")
    rows = rows.withColumn("windows", F.transform(
        F.slice("word_hashes", 1, F.greatest(F.size("word_hashes") - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get("word_hashes", i + k) for k in range(1, WINDOW)))))
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    rows = rows.withColumn("by_hash", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))))
    rows = rows.withColumn("repeats", F.sort_array(F.transform(
        F.filter("by_hash", lambda x, i: (x["hash"] == F.get("by_hash", i - 1)["hash"])
                 | (x["hash"] == F.get("by_hash", i + 1)["hash"])),
        lambda x: x["at"])))
    covered = F.transform("repeats", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - at, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    ).drop("word_hashes", "windows", "by_hash", "repeats")
