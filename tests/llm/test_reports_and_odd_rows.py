"""Reports of the corpus queries, thresholds, and tables with odd columns or no rows; all rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshelf.llm import bpe, exact, html_text, lines, mixing, secret_scan, simhash, toxicity, vector_search
from lakeshelf.llm.queries import RANK_FILE

DOCS = "doc_id long, text string, source string"


def test_fingerprints_bit_by_bit():
    for text in ["", " \t", "One", "a b c", "One two three FOUR five, é six", "a b c d a b c d a b c d", "x " * 500 + "y"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == want


@pytest.mark.parametrize("sites", [4, 5, 6, 7, 8])
def test_lines_near_the_threshold_are_counted_exactly(spark, sites):
    docs = [(i, f"own {i}\nspread", f"s{i % sites}") for i in range(3 * sites)]
    found = lines.remove_site_boilerplate(spark.createDataFrame(docs, DOCS).repartition(3), min_sites=6).collect()
    assert {("spread" in r.text) for r in found} == {sites < 6}


def test_secret_report(spark):
    text = 'é password = "hunter22" AKIA' + "Q7" * 9 + " " + "0af9" * 7
    report = {r.doc_id: r for r in secret_scan.secret_report(secret_scan.find_secrets(
        spark.createDataFrame([(1, text, "s"), (2, None, "s")], DOCS))).collect()}
    places = [(m.start(), kind, m.end()) for kind, pattern in (
        ("assign", r'password = "hunter22'), ("access", "AKIA[A-Z0-9]+"), ("hex", "[0-9a-f]{24,}")) for m in re.finditer(pattern, text)]
    spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(places))
    assert (report[1].n_assign, report[1].n_access, report[1].n_hex) == (1, 1, 1)
    assert report[1].spans == spans and report[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert report[2].spans == "" and report[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_column_of_the_input_is_lost(spark):
    names = ["key", "twins", "turns", "row", "at", "finish", "__key", "toxicity_scores", "text_hash", "group"]
    docs = spark.createDataFrame([(i, f"text number {i % 3}", "s", *range(len(names))) for i in range(6)],
                                 f"{DOCS}, {', '.join(n + ' int' for n in names)}")
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    for kept in (exact.without_exact_duplicates(docs), simhash.without_near_duplicates(docs), mixing.mixed(docs),
                 toxicity.without_toxic(docs, labels)):
        assert kept.columns == docs.columns and kept.count()
        assert {tuple(r)[3:] for r in kept.collect()} == {tuple(range(len(names)))}


def test_repeated_rows_of_vectors_and_pages(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (3, [0, 1])], "id long, vector array<long>")
    found = vector_search.top_products(vectors, vectors.where("id = 1"), 5).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 11), (2, 2, 11), (3, 3, 2)]
    page = (1, "http://a.b/", "<article><p>Said twice")
    pages = spark.createDataFrame([page, page], "page_id long, url string, html string")
    assert [r.text for r in html_text.main_text(pages).collect()] == ["Said twice"] * 2


def test_a_corpus_without_documents(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    coder = bpe.ByteBPE(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    assert coder.encode(docs, "text").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_later_links_learn_from_predictions_for_unseen_rows(monkeypatch):
    rng = np.random.default_rng(14)
    x, folds = rng.integers(0, 2, (80, 3)).astype(float), np.arange(80) % 4
    labels = np.column_stack([x[:, 0] > rng.random(80) / 2, rng.random(80) > 0.5]).astype(int)
    unseen = np.zeros(80)
    for fold in range(4):
        out = folds == fold
        unseen[out] = toxicity.Linear().fit(x[~out], labels[~out, 0].astype(float)).predict(x[out])
    fitted, fit = [], toxicity.Linear.fit
    monkeypatch.setattr(toxicity.Linear, "fit", lambda self, x, y: fitted.append(x) or fit(self, x, y))
    toxicity.fit_models(x, labels, folds)
    second = next(x for x in fitted if x.shape == (80, 4))
    np.testing.assert_allclose(second[:, 3], unseen)
