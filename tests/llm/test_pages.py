"""Page text and URL rules; pages and addresses are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesflow.llm.jobs import URL_RULES
from seriesflow.llm.page_text import page_text, visible_text
from seriesflow.llm.url_rules import judge_urls


def test_layout():
    assert page_text("<table><tr><th>a<th>bb<tr><td>ccc<td>d</table>after") == "a    bb\nccc  d\n\nafter"
    assert page_text("<ol><li>x<li>y<ul><li>z</ul></ol>") == "1. x\n2. y\n  - z"
    assert page_text("a<b>b</b> c<p>p<p hidden>q<div style='display: none'>u</div>t") == "ab c\n\np\n\nt"
    assert page_text("<head><title>t</title></head><script>x</script>1 &lt; 2<br>next</i></div>") == "1 < 2\nnext"
    assert page_text(None) == page_text("") == ""


def test_cells_without_a_row_keep_their_text():
    assert page_text("<table><td>A<td>B</table>") == "A  B"
    assert page_text("<table><tr><td>A</tr><td>B<th>C<tr><td>D</table>") == "A\nB  C\nD"
    for part in ("thead", "tbody", "tfoot"):
        assert page_text(f"<table><{part}><td>A</td><td>B</{part}><tr><td>C</table>") == "A  B\nC"
    assert page_text("<table><caption>x<td>A<td>B</table>") == "x\nA  B"
    assert page_text("<table><colgroup><col><td>A<td>B</table>") == "A  B"


def test_deep_and_broken_pages():
    assert page_text("<div>" * 50_000 + "x") == "x"
    assert page_text("<table><tr><td>" * 60 + "x") == "x"
    assert page_text("<p <b>>a</p></td></table><<") != ""
    assert page_text("<table><tr><td>" * 500 + "x") == page_text("<table>" + "<colgroup>" * 5000 + "<td>x") == "x"
    assert page_text("<div>" * 300 + "<table><td>A<td>B") == "A  B"
    assert page_text("a<![foo[bar]]>b") == "ab"


def test_cells_keep_apart_and_in_their_columns():
    assert page_text("<td>A<td>B") == "A B"
    assert page_text("<table><form><tr><td>A<td>B</form></table>") == "A  B"
    assert page_text("<table><tr><td colspan=2>A<td>B<tr><td>cc<td>dd<td>e</table>") == "A       B\ncc  dd  e"
    assert page_text("<table><tr><td colspan=2>wide cell<td>B<tr><td>c<td>d<td>e</table>") == "wide cell  B\nc  d       e"
    assert page_text("<ul><li><p>a<li><li><table><td>t</table></ul>") == "- a\n-\n-\nt"


def test_page_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>a")], "page_id long, html string")
    assert [r.text for r in pages.select(visible_text(F.col("html")).alias("text")).collect()] == ["", "a"]


def test_url_verdicts(spark):
    expected = {
        "http://a.ORG/x": "org/", "http://example.org/es/1": "example.org/es/", "http://m.example.org/en/12?q": "example.org/en/1",
        "http://example.org/es": "org/", "http://myexample.org/es/": "org/", "http://x.com/fr/": "com/fr/",
        "http://x.com/de/a#b": "com/de/", "http://x.com/den": None, "http://org": None, "http://x.net/": None, "": None,
        "no address": None, "https://x.org:80/": None, "x://y.org?u=http://z.com/de/": None, None: None,
    }
    rows = spark.createDataFrame([(u, "own") for u in expected], "url string, verdict string")
    got = judge_urls(rows, URL_RULES).collect()
    assert {r.url: r.rule for r in got} == expected
    assert {r.verdict for r in got if r.rule in ("example.org/es/", "example.org/en/1", "com/de/")} == {"block"}
    assert {r.verdict for r in got if r.rule in (None, "org/", "com/fr/")} == {"allow"}
    assert {(r.host, r.path) for r in got if r.url in (None, "", "no address")} == {("", "")}
