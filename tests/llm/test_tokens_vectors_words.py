"""Tokens, whitened vectors and spelling variants against libraries and brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from string import punctuation

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesflow.llm.jobs import encoded_texts, tokenizer_path, whitened_embeddings
from seriesflow.llm.singular_vectors import right_singular
from seriesflow.llm.spelling import letter_runs, spelling_variants
from seriesflow.llm.whitening import whitened_components
from seriesflow.llm.word_tokens import MergeRules, WordTokenizer, encode_documents, text_of_ids

WORD_ENDS = "word_bpe_49k.json"
rng = random.Random(11)

TEXTS = [
    None, "", " \n\t ", "<|endoftext|>", "a<|startoftext|>B <|endoftext", "It's DON'T '' 's '", "ΑΣ ΣΑΣ İstanbul Straße",
    "é é ́x", "日本語のテキスト" * 200, "a" * 50_000, "abab" * 30 + " " + "ha" * 60, "1234 5 6 7", "😀👍🏽 \x00\x1f",
    *("".join(rng.choices("aabcdeiorstnhé' ", k=rng.randint(1, 200))) for _ in range(300))]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(name=WORD_ENDS))


def test_ids_and_decoded_texts_equal_the_library_s(spark, library):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS + TEXTS[:20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tokenizer_path(name=WORD_ENDS)
    encoded = encode_documents(docs, path).withColumn("again", text_of_ids(F.col("ids"), path)).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        wanted = library.encode(row.document.text or "", add_special_tokens=False).ids
        assert row.ids == wanted and row.document.ids == "extra"
        assert row.decoded == row.again == library.decode(wanted, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).collect() == []


def test_every_character_is_encoded_as_the_library_does(library):
    own = WordTokenizer(tokenizer_path(name=WORD_ENDS))
    texts = [f"a{chr(c)}b {chr(c)}" for c in [*range(1, 0xD800), *range(0xE000, 0x12000), *range(0x1F000, 0x20000)]]
    wanted = library.encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(ids, "<i4").tolist() == other.ids for ids, other in zip(own.encode(texts), wanted))


def test_words_before_a_sign_are_encoded_as_the_library_does(library):
    own = WordTokenizer(tokenizer_path(name=WORD_ENDS))
    texts = [f"Word{sign} word{sign}{sign} W{sign} {sign}" for sign in punctuation]
    wanted = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in own.encode(texts)] == [other.ids for other in wanted]


@pytest.mark.parametrize("times", [1, 60])  # a short word and a long one
def test_two_merges_may_give_the_same_token(times):
    vocab = {token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    rules = MergeRules(vocab, ["b c", "a b", "ab c", "a bc"])
    assert rules.merge([0, 1, 2] * times) == [5] * times


def test_forgetting_words_changes_no_ids():
    small, large = (WordTokenizer(tokenizer_path(name=WORD_ENDS), size) for size in (1, 10_000))
    for text in TEXTS:
        assert small.encode([text or ""]) == large.encode([text or ""])


def test_document_digests_have_one_row_each(spark, tiny_dir):
    rows = encoded_texts(spark, tiny_dir)
    assert rows.count() == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(80, 12)),
    np.random.default_rng(2).normal(size=(80, 12)) * 0.1 ** np.arange(12),
    np.random.default_rng(3).normal(size=(40, 3)) @ np.random.default_rng(4).normal(size=(3, 12)),
    np.eye(12), np.kron(np.eye(3), np.random.default_rng(5).normal(size=(20, 4))), np.ones((12, 12)),
], ids=["plain", "graded", "few directions", "all equal", "three equal blocks", "one direction"])
def test_singular_vectors_of_small_matrices(rows):
    square = np.linalg.qr(rows, mode="r")
    values, vectors = right_singular(square, 12)
    known = np.linalg.svd(rows, compute_uv=False)
    assert np.sqrt(values) == pytest.approx(known, rel=1e-9, abs=1e-14 * known[0])
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-13
    assert np.abs(rows.T @ (rows @ vectors) - vectors * values).max() < 1e-13 * values[0]


def test_whitened_components_match_an_eigen_decomposition(spark):
    random_rows = np.random.default_rng(6).normal(size=(500, 8)) * 0.6 ** np.arange(8)
    vectors = [*random_rows.tolist(), *random_rows[:50].tolist(), [1.0] * 3]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, []]
    table = spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(vectors + odd)], "vec_id long, v array<double>, x double")
    found = whitened_components(table.repartition(5), "v").orderBy("component", "row.vec_id").collect()
    x = np.floor(256 * np.array(vectors[:550])).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(found) == 4 * 550
    for k in range(4):
        own = np.array([row.whitened for row in found[550 * k:550 * (k + 1)]])
        wanted = (x - fit.mean(0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert own * np.sign(own @ wanted) == pytest.approx(wanted, abs=1e-11)
        assert found[550 * k].explained == pytest.approx(values[-1 - k] / values.sum())
    assert found[0].deviation == ((len(fit) * x[0] - fit.sum(0)) ** 2).sum()
    assert found[0].n == len(fit) and found[0].identity_error < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, v array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]):
        assert whitened_components(spark.createDataFrame(rows, schema), "v").collect() == []
    line = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], schema)
    assert sorted(abs(row.whitened) for row in whitened_components(line, "v").collect()) == pytest.approx([1, 1])


def test_every_embedding_has_four_components(spark, tiny_dir):
    assert whitened_embeddings(spark, tiny_dir).count() == 4 * spark.read.parquet(f"{tiny_dir}/embeddings.parquet").count()


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) > len(a) + 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected_variants(words: list[str]) -> set[tuple]:
    n = {word: count for word, count in Counter(words).items() if len(word) >= 6 and count >= 5}
    form, near = {}, {}
    for word in n:
        others = [x for x in n if one_edit(word, x)]
        near[word] = len(others)
        if others and n[best := min(others, key=lambda x: (-n[x], x))] >= 5 * n[word]:
            form[word] = best
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n[word], near[word], n.get(form.get(word))))
    return rows


def test_variants_match_brute_force(spark, monkeypatch):
    pool = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(600)]
    words = [word for word in pool for _ in range(int(5 * 6 ** rng.choice([0, 0, 0, 1, 2])))]
    words += ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["aaaaaaaa"] * 125 + ["x" * 3000] * 5 + ["x" * 3001] * 30 + ["\x00" * 6] * 5
    table = spark.createDataFrame([(word, 1) for word in words] + [(None, 1)], "word string, n int")
    wanted = expected_variants(words)
    assert any(form and root != form for _, form, root, *_ in wanted)
    assert set(map(tuple, spelling_variants(table).collect())) == wanted
    monkeypatch.setattr("seriesflow.llm.spelling.BLOCK", 7)  # crowded halves, cut into many blocks
    assert set(map(tuple, spelling_variants(table).collect())) == wanted
    assert spelling_variants(table.limit(0)).collect() == []


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ x1y don't"), (2, None), (3, "")], "doc_id long, text string")
    assert [row.word for row in letter_runs(docs).collect()] == ["Été", "ÉtÉ", "x", "y", "don", "t"]
    assert [row.word for row in letter_runs(docs, 3).collect()] == ["Été", "ÉtÉ", "don"]
