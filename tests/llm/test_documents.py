"""Document operators against brute force; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import jaccard_join, packing, passages, quality_rules, term_fingerprints
from seriesflow.llm.domain_mix import mix_documents
from seriesflow.llm.jobs import quality_scores, tokenizer_path

rng = random.Random(7)


def words(n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def edited(text: str, places: list[int]) -> str:
    own = text.split()
    for at in places:
        own[at] = "edited"
    return " ".join(own)


BASE = " ".join(words(200))
TEXTS = [None, "", " \n\t", "one", "one two three four", BASE, BASE, edited(BASE, [3]), edited(BASE, [100, 180]),
         edited(BASE, list(range(0, 200, 10))), "the the the the the the the the the the the the", BASE.upper(),
         "a\n\na\nb\na", "$$$ ### a&& b||", " ".join(words(30_000)), "<|endoftext|> x  y \n z ", "日本語 テキスト é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "one-host" if i % 3 else None, "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def counts(text: str) -> tuple:
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_brute_force(spark, docs, no_docs, tiny_dir):
    for table in (docs, spark.read.parquet(f"{tiny_dir}/documents.parquet")):
        rows = quality_rules.judge_documents(table).collect()
        assert len(rows) == table.count()
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.document.text or "")
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
            assert not (r.base_failed and r.kept)
    assert quality_rules.judge_documents(no_docs).collect() == []


def test_a_host_of_failing_documents_takes_its_good_ones_along(spark):
    rows = [(i, BASE if i % 40 == 0 else "too short", "bad") for i in range(200)]
    rows += [(i, BASE if i % 10 else "too short", f"good{i % 5}") for i in range(200, 600)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.document.source: r.n for r in judged.where("kept").groupBy("document.source").count().select(
        F.struct("source").alias("document"), F.col("count").alias("n")).collect()}
    assert "bad" not in kept and sum(kept.values()) == 360


def shingles(text: str | None) -> set:
    own = (text or "").split()
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def test_similar_documents_share_a_class(docs, no_docs):
    got = {r.doc_id: r.class_id for r in jaccard_join.similar_documents(docs).collect()}
    sets = [shingles(t) for t in TEXTS]
    roots = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                roots = [min(roots[i], roots[j]) if r in (roots[i], roots[j]) else r for r in roots]
    assert got == dict(enumerate(roots))
    assert jaccard_join.similar_documents(no_docs).collect() == []


def test_every_link_of_a_large_group_is_counted(spark):
    many = [edited(BASE, rng.sample(range(200), 3)) for _ in range(600)] + [BASE] * 2
    sets = [shingles(t) for t in many]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    table = spark.createDataFrame(list(enumerate(many)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(table).collect()}
    assert min(links) < max(links) and got == {i: (0, n) for i, n in enumerate(links)}


def test_texts_far_apart_in_a_crowded_band_meet(spark):
    rows = [(i, [1], rng.randbytes(64)) for i in range(1, 2999)]
    rows += [(0, [1], b"\x00" + b"same" * 15 + b"abc"), (2999, [1], b"\xff" + b"same" * 15 + b"abc")]
    nodes = spark.createDataFrame(rows, "node long, bands array<long>, values binary")
    assert [{*r} for r in jaccard_join.candidate_links(nodes, 0.8, 1e-5).collect()] == [{0, 2999}]


def test_pruning_keeps_pairs_at_the_threshold():
    needed = jaccard_join.least_agreements(0.8, 1e-5)
    assert list(needed) == list(range(8, 65, 8))
    lost = 0
    for _ in range(2000):
        hits = [rng.random() < 0.8 for _ in range(64)]
        lost += any(sum(hits[:k]) < least for k, least in needed.items())
    assert lost <= 4


def test_packing_holds_every_id_once(docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path()).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == crc32(b"".join(x.to_bytes(4, "little") for x in part)) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(own) for i, own in ids.items()}
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(no_docs, tokenizer_path()).collect() == []


def test_best_fit_takes_the_tightest_window():
    for _ in range(50):
        lengths = sorted((rng.randint(1, 64) for _ in range(200)), reverse=True)
        rooms: list[int] = []
        for length, (window, offset) in zip(lengths, packing.best_fit(lengths, 64)):
            fitting = [room for room in rooms if room >= length]
            if window == len(rooms):
                assert not fitting
                rooms.append(64)
            assert rooms[window] == min(fitting, default=64) and offset == 64 - rooms[window]
            rooms[window] -= length


def test_repeated_passages_are_found(spark, no_docs):
    passage = ". ".join(" ".join(words(12)) for _ in range(5)) + "."
    texts = [f"{' '.join(words(40))}. {passage}\n{' '.join(words(60))}." if i < 4 else " ".join(words(90)) + "." for i in range(8)]
    texts += [None, "", "Licensed under the same terms as always.", "Licensed under the same terms as always."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(table).collect()}
    assert sorted(found) == [0, 1, 2, 3]
    assert [found[i].removable for i in range(4)] == [False, True, True, True]
    assert all(texts[i][r.start:r.end] == passage and r.first_doc_id == 0 for i, r in found.items())
    assert passages.repeated_passages(no_docs).collect() == []


def test_texts_are_hashed_once_although_pieces_overlap(monkeypatch):
    hashed, whole = [], passages.shingle_hashes
    monkeypatch.setattr(passages, "shingle_hashes", lambda data, bounds: hashed.append(len(data)) or whole(data, bounds))
    text = ". ".join(" ".join(words(12)) for _ in range(5)) + "."
    (places, contents, _, _), = passages.cut_texts(iter([pa.RecordBatch.from_pydict({"doc_id": [7], "text": [text]})]))
    assert len(contents) == 6 and places[0].to_pylist() == [7] * 6 and hashed == [len(text)]


def test_short_sentences_that_lack_a_word_are_near(spark):
    own = words(9)
    table = spark.createDataFrame([(0, " ".join(own) + "."), (1, " ".join(own[1:]) + ".")], "doc_id long, text string")
    found = passages.repeated_passages(table, recall=0.99999, min_words=8).collect()
    assert {(r.doc_id, r.n_words) for r in found} == {(0, 9), (1, 8)}
    assert passages.shortest_near(0.8) == 8


def test_nearly_equal_paragraphs_are_found(spark):
    texts = [BASE + ".", edited(BASE, [150]) + ".", " ".join(words(200)) + "."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in passages.repeated_passages(table).collect()) == [0, 1]


def test_all_near_sentences_of_a_crowded_band_are_linked(spark):
    notice = words(18)
    pairs = []
    for _ in range(200):
        own = words(14)
        pairs += [[*notice, *own], [*notice, *own[:-2], *words(2)]]  # 26 of 30 shingles
    table = spark.createDataFrame([(i, " ".join(own) + ".") for i, own in enumerate(pairs)], "doc_id long, text string")
    found = {r.doc_id: r.first_doc_id for r in passages.repeated_passages(table, recall=0.99999).collect()}
    assert found == {i: i // 2 * 2 for i in range(400)}


def test_fingerprints(docs, no_docs):
    lexicon = term_fingerprints.fit_lexicon(docs, min_idf=0.0)
    got = {r.doc_id: r.mark for r in term_fingerprints.with_fingerprint(docs, F.col("text"), lexicon, "mark").collect()}
    assert got[5] == got[6] and set(got[0]) == set(got[1]) == {term_fingerprints.EMPTY}
    assert got[5] != got[7] and sum(a == b for a, b in zip(got[5], got[7])) > sum(a == b for a, b in zip(got[5], got[14]))
    assert term_fingerprints.with_fingerprint(
        no_docs, F.col("text"), term_fingerprints.fit_lexicon(no_docs), "mark").collect() == []


def test_held_out_documents_are_scored_well(spark, small_dir):
    scores = quality_scores(spark, small_dir).where("held_out").join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    right = scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.95


def test_mixed_tokens_match_the_weights(spark, no_docs):
    rows = [(i, " ".join(words(50) + (["moron"] * 3 if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain int")
    mixed = mix_documents(table, table, [0.95, 0.05]).cache()
    totals = mixed.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("domains")[k]) for k in (0, 1))).first()
    assert totals[1] / sum(totals) == pytest.approx(0.05, abs=0.001)
    assert mixed.agg(F.min("rate")).first()[0] >= 0
    unlearnt = mix_documents(table, table.limit(0), [0.95, 0.05])
    assert unlearnt.where("rate != 1").count() == 0
    assert mix_documents(no_docs, table, [0.95, 0.05]).collect() == []


def test_a_domain_short_of_its_share_is_raised(spark):
    rows = [(i, " ".join(words(50) + (["moron"] * 3 if i % 10 == 0 else [])), int(i % 10 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain int")
    totals = mix_documents(table, table, [0.5, 0.5]).agg(
        *(F.sum(F.col("n_tokens") * F.col("rate") * F.col("domains")[k]) for k in (0, 1))).first()
    assert totals[1] / sum(totals) == pytest.approx(0.5, abs=0.001)


def test_the_tokenizer_folder_is_a_setting():
    assert tokenizer_path("folder") == os.path.join("folder", "byte_bpe_50k.json")


def test_short_and_tab_separated_lines_are_found(spark):
    lines = "\n".join(" ".join(words(4)) for _ in range(20))
    tabbed = "\t".join(words(30))
    texts = [f"one\n{lines}\n{' '.join(words(9))}", f"{' '.join(words(3))}\n{lines}", f"{tabbed}\nx", f"y z\n{tabbed}"]
    table = spark.createDataFrame([*enumerate(texts), *enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(table).collect()}
    assert {i: (texts[i][r.start:r.end], r.n_words, r.first_doc_id) for i, r in found.items()} == {
        0: (lines, 80, 0), 1: (lines, 80, 0), 2: (tabbed, 30, 2), 3: (tabbed, 30, 2)}


def test_near_paragraphs_match_brute_force(spark):
    texts = []
    for _ in range(60):
        base = words(rng.randint(20, 80))
        texts += [" ".join(base)] + [edited(" ".join(base), rng.sample(range(len(base)), rng.randint(1, 3))) for _ in range(4)]
    sets = [shingles(t) for t in texts]
    near = {i for i, a in enumerate(sets) if any(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in passages.repeated_passages(table).collect()}
    assert found <= near and len(found) >= 0.97 * len(near) and len(near) < len(texts)


def test_a_mix_keeps_half_of_a_corpus_that_lacks_its_largest_domain(spark):
    rows = [(i, " ".join(words(50) + (["moron"] * 3 if i % 2 else [])), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain int")
    few = labelled.where("domain = 1 or doc_id < 6")
    totals = mix_documents(few, labelled, [0.9, 0.1]).agg(F.sum("n_tokens"), *(
        F.sum(F.col("n_tokens") * F.col("rate") * F.col("domains")[k]) for k in (0, 1))).first()
    assert totals[1] / (totals[1] + totals[2]) == pytest.approx(0.9, abs=0.001)
    assert totals[1] + totals[2] >= 0.499 * totals[0]
    with pytest.raises(ValueError, match="No rates found"):
        mix_documents(labelled.where("doc_id = 1"), labelled, [0.9, 0.1])
