"""Spans of personal data against a plain Python search; all texts are made up for the tests."""

from __future__ import annotations

import re

from seriesflow.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(digits[::-1])) % 10 == 0


def expected(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


TEXTS = [
    None, "", " ", "a@b.c", "a@b.com_x@c.de", "x@y", "@", "été jo.81@mail7.example.com, ça", "1.2.3.4.5.6.7.8",
    "300.1.1.1 and 001.002.003.255 and 1.2.3.256", "card 4111 1111 1111 1111 and 4111-1111-1111-1112.",
    "4111111111111111 4111111111111111", "call +1 (243) 555-5526.", "+1 2", "+49 30 1234567 +1 (301) 555-0346)",
    "𝒳 4111111111111111 𝒳 a.b@c.d.e.", "0" * 16, "9" * 30_000, "a" * 30_000 + "@", "1.1.1.1" * 5, "a@b.c@d.e f@g.h@",
    "10.0.0.1, 0.0.0.0, 000.10.20.0 and 0256.0.0.0",
]


def test_spans_by_format_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "kind") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.document.doc_id: [tuple(x) for x in r.base] for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t or "") for i, t in enumerate(TEXTS)}


def test_given_documents_match_a_plain_search(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    got = {r.document.doc_id: [tuple(x) for x in r.base] for r in find_personal_data(docs, ["doc_id"]).collect()}
    assert got == {r.doc_id: expected(r.text) for r in docs.collect()}


def test_a_context_of_known_numbers_finds_numbers_in_other_formats(spark):
    rows = [f"please call me at +1 (301) 555-03{i}0 today" for i in range(10, 18)]
    rows += ["please call me at 555-0199, today", "it took 555-0199 steps", "version is 2.0"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.document.doc_id: [tuple(x) for x in r.spans] for r in find_personal_data(docs).collect()}
    assert got[8] == [("phone", 18, 26)]
    assert got[9] == [] and got[10] == []
    assert all(len(got[i]) == 1 for i in range(8))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).collect() == []
