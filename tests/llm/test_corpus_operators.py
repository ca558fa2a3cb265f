"""Corpus operators against brute-force versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshelf.llm import bpe, exact, html_text, lines, mixing, secret_scan, simhash, substrings, toxicity, vector_search
from lakeshelf.llm.queries import RANK_FILE

SCHEMA = "doc_id long, text string, source string, id string, key int, spans string"


def rows(spark, texts, sources=None):
    """Documents with extra columns whose names operators use themselves."""
    data = [(i, t, sources[i] if sources else f"s{i % 3}", "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Words, repeated passages, copies, edited copies, and odd values."""
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9))) for _ in range(n))
    shared, out = [words(rng.randint(5, 60)) for _ in range(8)], []
    for _ in range(120):
        text = "\n".join(rng.choice([rng.choice(shared), words(rng.randint(1, 50))]) for _ in range(rng.randint(0, 5)))
        if out and rng.random() < 0.3:
            text = rng.choice(out).upper() if rng.random() < 0.3 else rng.choice(out) + rng.choice(["", "#"])
        out.append(text)
    return [*out, None, "", None, " \t\n", "a" * 3000, "xyz" * 300, "ab " * 20_000]


def test_repeated_bytes_go(spark, texts, monkeypatch):
    length, data = 64, [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for widths in (substrings.WIDTHS, (64, 5, 1)):
        monkeypatch.setattr(substrings, "WIDTHS", widths)
        found = {r.doc_id: r for r in substrings.remove_repeated_substrings(rows(spark, texts), length=length).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(data):
            covered = bytearray(len(text))
            for at in range(len(text) - length + 1):
                if counts[text[at:at + length]] > 1:
                    covered[at:at + length] = b"\1" * length
            assert bytes(found[i].kept) == bytes(b for b, c in zip(text, covered, strict=True) if not c)
            assert [(s.start, s.end) for s in found[i].spans] == [m.span() for m in re.finditer(b"\1+", bytes(covered))]


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    for r in exact.exact_duplicates(rows(spark, texts)).collect():
        text = (texts[r.doc_id] or "").encode().lower()
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text).hexdigest()
    kept = exact.without_exact_duplicates(rows(spark, texts))
    assert kept.columns == rows(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_one_of_equal_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "A")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact.without_exact_duplicates(docs).collect()) == [(0, "b"), (2, "A")]
    assert simhash.without_near_duplicates(docs.where("doc_id = 1")).count() == 1


def test_rows_without_ids_stay_apart(spark):
    texts = ["text 213859", "text 265270"]  # equal in Spark's 32-bit hash
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r.text for r in exact.without_exact_duplicates(docs).collect()) == texts


def test_withdrawn_digests_are_deleted(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    digests = exact.text_digests(docs, "doc_id", "text")
    left = exact.live_digests(digests, digests.where("id = 1").select("digest")).collect()
    assert [(r.id, r.copies) for r in left] == [(3, 1)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 400)), max_size=900))
def test_cuckoo_index_acts_like_a_dict(steps):
    index, held = exact.CuckooIndex(8), {}
    for add, n in steps:
        key = hashlib.sha256(str(n).encode()).digest()
        assert (key in index) == (key in held)
        if add and key not in held:
            index.add(key, [n])
            held[key] = n
        elif not add:
            assert index.remove(key) == (held.pop(key, None) is not None)
    assert all(k in index for k in held) and len(index) == len(held)


@pytest.mark.parametrize("sample, divide", [(1 << 16, 16), (64, 1)])
def test_near_copies_are_linked_exactly(spark, monkeypatch, sample, divide):
    # With a small sample, shards outgrow their size and are divided again.
    rng = np.random.default_rng(5)
    bits = [int(x) for x in rng.integers(0, 1 << 63, 150)]
    for _ in range(450):  # chains and crowds of neighbours
        flips = rng.choice(64, rng.integers(0, 6), replace=False)
        bits.append(bits[rng.integers(len(bits))] ^ sum(1 << int(b) for b in flips))
    bits = np.unique(np.array(bits, np.uint64))
    for name, value in {"SHARD": 16, "SAMPLE": sample, "DIVIDE": divide}.items():
        monkeypatch.setattr(simhash, name, value)
    prints = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    links = [(np.int64(r.a).view(np.uint64), np.int64(r.b).view(np.uint64))
             for r in simhash.close_fingerprints(prints, 4).collect()]
    assert all(np.bitwise_count(a ^ b) <= 64 for a, b in links)

    def groups(pairs):
        label = {int(b): int(b) for b in bits}

        def root(x):
            while label[x] != x:
                x = label[x]
            return x
        for a, b in pairs:
            a, b = root(int(a)), root(int(b))
            label[max(a, b)] = min(a, b)
        return [root(int(b)) for b in bits]
    close = [(bits[i], bits[j]) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4)]
    assert groups(links) == groups(close)


def test_near_duplicate_rows(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(rows(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert found[120].fingerprint == "0" * 16 and found[120].component_id == found[121].component_id
    kept = simhash.without_near_duplicates(rows(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})


def test_tokens_equal_the_vocabularys_own_encoder(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(path))}
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "日本語 😀 <|endoftext|> <unk>", "\n\n \r\n", "ÿ\x00", "it's I'LL 1234567890"]
    coder = bpe.ByteBPE(spark, path)
    coded = coder.encode(rows(spark, odd), "text")
    for r in coded.withColumn("bytes", coder.decode(F.col("text"))).collect():
        assert r.text == encoder.encode_ordinary(odd[r.doc_id] or "")
        assert bytes(r.bytes) == (odd[r.doc_id] or "").encode()


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    texts = [None, "", *["w " * rng.randint(1, 40) for _ in range(900)]]
    sources = [None, "none", *[rng.choice(["big"] * 6 + ["b", "c", None]) for _ in range(900)]]
    docs = rows(spark, texts, sources)
    plan = mixing.mix_plan(docs).drop("key").collect()
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(5)).drop("key").collect())
    taken, target, size = Counter(), {}, Counter()
    for r in plan:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken in (0, r["size"], 2 * r["size"])
        taken[sources[r.doc_id]] += r.taken
        size[sources[r.doc_id]] += r["size"]
        target[sources[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 40 and t <= 2 * size[s] + 1e-6 for s, t in target.items())
    # Targets by weight: serve all sources at their rates until the budget is spent, each up to its limit.
    names = sorted(s for s in size if s is not None) + [None]
    weight, level = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 0.0
    low, high = 0.0, 2.0 * sum(size.values())
    for _ in range(200):
        level = (low + high) / 2
        spent = sum(min(2 * size[s], level * weight[s]) for s in names)
        low, high = (level, high) if spent < 1.5 * sum(size.values()) else (low, level)
    assert target == pytest.approx({s: min(2 * size[s], level * weight[s]) for s in names})
    # The mix ends where the turns of all sources together, in the order of their times, spend the budget.
    turns = sorted((r.finish + (i * r.source_size - r["size"] / 2) / r.target, r.doc_id, r["size"])
                   for r in plan if r.target for i in range(2))
    served, takes, budget = 0, Counter(), sum(target.values())
    for _, doc, words in turns:
        served += words
        if served - words / 2 > budget:
            break
        takes[doc] += words
    assert {r.doc_id: r.taken for r in plan if r["size"]} == {r.doc_id: takes[r.doc_id] for r in plan if r["size"]}
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.passes for r in plan)


def test_secrets_have_right_places(spark):
    # Made up for the test: none of these credentials exist.
    texts = ['é password = "hunter22" x', "token=ab secret=token:abcdef", "AKIA" + "Q7" * 9 + " 😀 " + "0af9" * 7,
             "passwd: abc", None, "", "x" * 50, " ".join(f"api_key={i:06d}" for i in range(700))]
    rng = random.Random(1)
    texts += ["".join(rng.choice(secret_scan.BASE64) for _ in range(43)) for _ in range(100)]
    texts += ["VersionVersionVersionVersionVersionVersion2"] * 100
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(rows(spark, texts)).collect()}
    for i, text in enumerate(texts[:8]):
        want = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGNMENT, text or "") if len(m[2]) >= 6]
        for kind, pattern in ((1, secret_scan.ACCESS_KEY), (2, secret_scan.HEX_STRING)):
            want += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "")]
        assert found[i] == sorted(want)
    assert sum(found[i] == [(0, 3, 43)] for i in range(8, 108)) >= 80
    assert not any(found[i] for i in range(108, 208))


def test_random_keys_in_one_case_are_found(spark):
    # Made up for the test: none of these keys exist.
    rng = random.Random(2)
    alphabets = [secret_scan.BASE32.lower(), secret_scan.BASE36.lower(), secret_scan.BASE36]
    texts = ["".join(rng.choice(letters) for _ in range(32)) for letters in alphabets for _ in range(100)]
    texts += ["versionversionversionversionversion2", "VERSION_OF_VERSION_8", "VERSIONVERSIONVERSIONVERSIONVERSION8"] * 30
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(rows(spark, texts)).collect()}
    for at in (0, 100, 200):
        assert sum(found[i] == [(0, 3, 32)] for i in range(at, at + 100)) >= 80
    assert not any(found[i] for i in range(300, 390))


def test_widespread_lines_go(spark):
    texts = [f"own {i}\nshared\n\nfew {i % 4 if i < 8 else i}" for i in range(40)] + [None, ""]
    sources = [f"s{i}" for i in range(41)] + [None]
    for r in lines.remove_site_boilerplate(rows(spark, texts, sources), min_sites=6).collect():
        assert r.text == (texts[r.doc_id] or "").replace("shared\n", "")
        assert r.n_removed == ("shared" in (texts[r.doc_id] or ""))


def test_best_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (200, 6))
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (500, None), (None, [1])],
                                  "id long, vector array<long>")
    found = vector_search.top_products(table, table.where("id % 20 = 0"), 5).collect()
    scores = vectors @ vectors.T
    want = [(q, rank + 1, i, -s) for q in range(0, 200, 20)
            for rank, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in range(200) if i != q)[:5])]
    assert sorted(tuple(r) for r in found) == want
    odd = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(vector_search.scaled(F.col("v"))).collect()] == [[128, -1], None, None, None]


def test_main_text_of_pages(spark):
    menu = "Home of all the good things and more of them to read"
    pages = [
        ("http://a.b/1", "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>x <b>y</b>\n z<p>w"
                         "<div class='comments'>me too</div></article><footer>f"),
        ("http://a.b/2", f"<div>{menu}</div><p>Only here, on this page alone"),
        ("http://A.b/3", f"<div>{menu}</div><p>Another text that stands by itself"),
        ("http://c.d/4", f"<div>{menu}</div>"), (None, None), ("", ""), ("x", "<script>var a = '</p>';</script>")]
    table = spark.createDataFrame([(i, *p, "k") for i, p in enumerate(pages)], "page_id long, url string, html string, key string")
    found = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    assert found == {0: "A & B\nx y z\nw", 1: "Only here, on this page alone", 2: "Another text that stands by itself",
                     3: menu, 4: "", 5: "", 6: ""}


def texts_of(spark, pages):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.main_text(table.repartition(3)).orderBy("page_id").collect()]


def test_only_what_most_pages_of_a_host_share_is_template(spark):
    menu, phrase = "Home of all the good things and more of them to read", "a phrase of some length that two of the pages hold"
    own = [f"Page {i} says {hashlib.sha256(bytes([i])).hexdigest()}" for i in range(9)]
    own[0] += f" {phrase}, and again {phrase}"
    own[1] += f" {phrase}"
    pages = [("http://a.b/", f"<div>{menu}</div><p>{text}") for text in own]
    copies = [("http://c.d/", f"<p>{own[2]}")] * 3
    assert texts_of(spark, pages + copies) == own + [own[2]] * 3


def test_pages_with_articles_show_what_is_template(spark):
    menu, text = "Home of all the good things and more of them to read", "An article that has a page of its own"
    assert texts_of(spark, [("http://a.b/1", f"<div>{menu}</div><p>Only here"),
                            ("http://a.b/2", f"<div>{menu}</div><article>{text}</article>")]) == ["Only here", text]


def test_omitted_end_tags(spark):
    # Pages made up for the test; each leaves out end tags that HTML lets authors omit.
    pages = {'<article><p class="share">Share this<p>Real text': "Real text",
             "<head><title>t</title><body><p>Hello": "Hello", "<head><title>t</title><p>Hello": "Hello",
             '<ul><li class="related">More<li>First<li>Second</ul><p>End': "First\nSecond\nEnd",
             "<dl><dt class=ad>Buy<dd>Kept<dt>Too</dl>": "Kept\nToo",
             "<table><tr class=promo><td>x<tr><td class=ad>y<td>z</table>after": "z\nafter",
             "<select><option>a<option>b</select><p>Chosen": "Chosen",
             "<p class=ad>Buy <b>now<div>Text</div>": "Text",
             "<div>A long text that stands beside the article of its page</div><article>Short</article>": "Short"}
    for page, text in pages.items():
        assert html_text.chosen_text("\n".join(t for _, t in html_text.page_blocks(page)).encode(), [
            k for k, _ in html_text.page_blocks(page)], np.zeros(len(page), bool)) == text


def test_pages_read_alike_with_and_without_optional_end_tags():
    rng, optional = random.Random(13), {"p", "li", "dt", "dd", "td", "tr", "tbody"}
    children = {"div": ["p", "ul", "dl", "table", "div"], "li": ["p", "ul", None], "dd": ["p", None], "td": ["p", "ul", None],
                "ul": ["li"], "dl": ["dt", "dd"], "table": ["tbody"], "tbody": ["tr"], "tr": ["td"]}

    def element(tag, depth):
        """The element with all end tags, and with some left out."""
        name = rng.choice([" class=ad", "", "", ""]) if tag in optional else ""
        kinds = [rng.choice(children.get(tag, [None])) for _ in range(rng.randint(1, 3))]
        if None in kinds or depth > 6:  # text alone: behind an element, it would need that element's end tag
            whole = short = f"word{rng.randrange(99)} "
        else:
            whole, short = map("".join, zip(*(element(kind, depth + 1) for kind in kinds), strict=True))
        end = "" if tag in optional and rng.random() < 0.7 else f"</{tag}>"
        return f"<{tag}{name}>{whole}</{tag}>", f"<{tag}{name}>{short}{end}"
    for _ in range(300):
        whole, short = element("div", 0)
        assert html_text.page_blocks(whole) == html_text.page_blocks(short)


def test_text_beside_articles(spark):
    text, teaser = "The text of this page is longer than any teaser. " * 3, "<article>Read this too</article>"
    text = text.strip()
    assert texts_of(spark, [
        ("http://a.b/1", f"<main><p>{text}</p>{teaser}{teaser}</main>"), ("http://c.d/2", f"<div>{text}</div>{teaser}{teaser}"),
        ("http://e.f/3", f"<aside><div>{teaser}</div></aside><main>Short</main>"),
        ("http://g.h/4", f"<div class='comments'><article>{text}</article></div><article>Short</article>"),
        ("http://i.j/5", f"<form><article>{text}</article></form>{teaser}")]) == [
            text, text, "Short", "Short", f"{text}\nRead this too"]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)

    def text(toxic):
        words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        return " ".join([*words, rng.choice(["grumbold", "grumbolding", "snarf"])] if toxic else words)
    toxic = [i % 5 == 0 for i in range(900)]
    docs = rows(spark, [text(t) for t in toxic] + [None, ""])
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic[:600])] + [(5000, None, 1)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).where("doc_id >= 600").collect()}
    right = sum((i in kept) != toxic[i] for i in range(600, 900))
    assert right >= 295 and {900, 901} <= kept
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()


def test_empty_tables(spark):
    docs, none = rows(spark, ["a"]).limit(0), spark.createDataFrame([], "id long, vector array<long>")
    results = [substrings.remove_repeated_substrings(docs), exact.without_exact_duplicates(docs), mixing.mixed(docs),
               simhash.without_near_duplicates(docs), secret_scan.find_secrets(docs), lines.remove_site_boilerplate(docs),
               vector_search.top_products(none, none, 5),
               html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and 0 < docs.count() <= 2 * before
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count()
