"""Corpus operators on small tables with odd rows, against brute force and exact expectations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessella.llm import (decontamination, language_id, line_dedup, main_text, mixing, near_duplicates, quality,
                          repeated_passages, toxicity, warc)
from tessella.llm.cuckoo import CuckooFilter
from tessella.llm.words import mix, split_words

# Columns that operators use inside; all texts below are made up for these tests.
CLASHING = "node long, key string, stripped string, language string, label string, number long, words int, gone long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone amber quiet harbour morning lantern field copper winter sail bread".split())
                    + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    shared = "This line stands in many documents of the corpus."
    rows = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "One"), (7, "One"), (None, "no id here"),
            (8, prose(2, 30_000)), (9, f"{shared}\nA"), (10, f"B\n  {shared.upper()} "), (11, f"{shared}\n{prose(3, 80)}"),
            (12, prose(4, 30) + " " + prose(3, 80))]
    rows = [(i, t, "en" if n % 3 else None, f"s{n % 3}" if n % 4 else None, len(t or ""), *[None] * 8) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}").repartition(3)


def test_near_duplicates(odd_docs):
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (7, 7, True), (None, None, True)} <= got


def test_exact_links_match_all_pairs():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 30))) for _ in range(60)]
    part = list(range(60))
    for a in range(60):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 60 * (len(sets[a]) + len(sets[b]) - both):
                part = [part[a] if p == part[b] else p for p in part]
    mine = list(range(60))
    for a, b in near_duplicates.exact_links(np.arange(60), sets, 60):
        mine = [mine[a] if p == mine[b] else p for p in mine]
    assert [[p == q for q in part] for p in part] == [[p == q for q in mine] for p in mine]


def test_sketch_fills_every_bin_and_estimates_similarity():
    items = mix(np.arange(1000, dtype=np.uint64))
    assert (near_duplicates.sketch(items[:1]) < 2**64 - 1).all()
    agree = np.mean(near_duplicates.sketch(items[:800], 1024) == near_duplicates.sketch(items[200:], 1024))
    assert abs(agree - 0.6) < 0.08


def test_line_dedup_and_reversal(spark, odd_docs):
    index = line_dedup.index_documents(odd_docs)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in
           line_dedup.drop_repeated_lines(odd_docs, index).select("row.doc_id", "stripped.*").collect()}
    assert got[9] == ("A", 2, 1) and got[10] == ("B", 2, 1) and got[11][2] == 0 and got[4] == ("", 1, 0)
    more = spark.createDataFrame([(100, "This line stands in many documents of the corpus.\nAnd this is quite a new one.")], "doc_id long, text string")
    counts = lambda i: sorted(map(tuple, i.counts.collect()))
    grown = line_dedup.add_documents(index, more)
    assert counts(grown) != counts(index)
    assert counts(line_dedup.delete_documents(grown, more)) == counts(index)


def test_cuckoo_filter():
    keys = mix(np.arange(50_000, dtype=np.uint64))
    table = CuckooFilter.sized(len(keys))
    assert table.insert(keys) and table.contains(keys).all()
    assert table.contains(mix(keys + np.uint64(1))).mean() < 0.001
    table.remove(keys[:1000])
    assert table.contains(keys[1000:]).all() and table.contains(keys[:1000]).mean() < 0.01


def test_decontamination_tolerates_replaced_words(spark, odd_docs):
    item = prose(9, 20).split()
    changed = [*item[:9], "replaced", *item[10:]]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50, f"{prose(5, 30)} {' '.join(changed)} {prose(6, 30)}")], "doc_id long, text string"))
    tests = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, "too short"), (1, " ".join(item).upper())], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_overlaps(docs, tests).collect()] == [(50, 1, 30, 50, 19)]


def test_repeated_passages(odd_docs):
    got = {(r["doc_id"], r["start_word"], r["end_word"]) for r in repeated_passages.repeated_passages(odd_docs).collect()}
    assert {(1, 0, 200), (2, 0, 200), (11, 9, 89), (12, 30, 110)} <= got and {g[0] for g in got} == {1, 2, 3, 11, 12}


def test_mix_meets_targets(odd_docs):
    rows = mixing.taken_words(odd_docs, block_words=8).collect()
    assert len(rows) == odd_docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) - sum(r["size"] for r in rows)) <= 8 * 4
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(odd_docs, block_words=8).collect()))


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 97):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("x"))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_quality_counts():
    texts = ["a b c d e a b c d e f", None, "", "x\nx\n\n x"]
    words, again = quality.repeated_words(pa.array(texts))
    assert list(words) == [11, 0, 0, 3] and list(again) == [10, 0, 0, 0]
    fits = [r["in_band"] for r in quality._measure(pa.array([prose(1, 300), "spam " * 300]), quality.BANDS).to_pylist()]
    assert fits == [True, False]


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a> menu</nav><div id="post"><h1>Big  news</h1>
        <p>First &lt;one&gt; <b>bo</b>ld.<aside>Buy now and save</aside><p>Second<script>var a = "</p>";</script> part.</div>
        <div class="comments"><p>Nice!</p></div><footer>Contact us</footer>"""
    assert main_text.main_text(page, {}) == "Big news First <one> bold. Second part."
    assert main_text.main_text(None, {}) == main_text.main_text("<p>", {}) == ""


def test_archive_round_trip_with_markers_inside(spark, tmp_path):
    fake = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "u", fake), (2, "u\r\nContent-Length: 9", ""), (3, None, None), (4, "v", "é\r\n\r\n"), (5, "w", fake), (None, "n", "WARC/1.0\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"))
    read = warc.read_archive(spark, str(tmp_path / "a")).select(warc.header_field("WARC-Type"), "payload").collect()
    assert sorted(map(tuple, read)) == sorted([("revisit", ""), ("revisit", ""), ("response", ""), ("response", "é\r\n\r\n"),
                                               ("response", fake), ("response", "WARC/1.0\r\n")])


def test_language_models(spark):
    rng = random.Random(0)
    texts = {"xx": "kalo mira tenu posa", "yy": "strum blick grauf zwern"}
    row = lambda lang: (" ".join(rng.choice(texts[lang].split()) for _ in range(30)), lang)
    models = language_id.fit_language_models(spark.createDataFrame([row(x) for x in ("xx", "yy") * 20] + [(None, "xx"), ("a", None)], "text string, lang string"))
    assert models.predict(["Mira, KALO!", "grauf strum", "12 ..", None])[0] == ["xx", "yy", "und", "und"]


def test_scripts_beyond_sixteen_bits_have_letters(spark):
    rng = random.Random(1)
    adlam = lambda: " ".join("".join(chr(rng.randrange(0x1E922, 0x1E944)) for _ in range(5)) for _ in range(30))
    docs = [(adlam(), "ff") for _ in range(20)] + [(prose(i, 30), "en") for i in range(20)]
    models = language_id.fit_language_models(spark.createDataFrame(docs, "text string, lang string"))
    assert models.predict([adlam(), adlam().upper(), prose(99, 9), "\U0001F600 \U0001F600"])[0] == ["ff", "ff", "en", "und"]


def test_toxicity_learns_words(spark):
    docs = [(i, prose(i, 60) + (" vexgrub" if i % 4 == 0 else "")) for i in range(200)] + [(500, None)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(500, 0), (None, 1), (7, None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    toxic, clean, empty = model.score([prose(900, 50) + " vexgrub", prose(901, 50), None])
    assert toxic > 0.7 > clean and empty < 0.7


def test_stages_keep_columns_and_take_empty_tables(spark, odd_docs, sf0001):
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, odd_docs.limit(0), sf0001)
        assert empty.count() == 0
        if stage is not corpus_pipeline.mix_sources:
            assert empty.columns == odd_docs.columns
    assert corpus_pipeline.drop_near_duplicates(spark, odd_docs, sf0001).where("doc_id in (2, 3)").isEmpty()


def test_words_are_hashed_alike_everywhere():
    words = split_words(pa.array(["Ab cd", None, "", "x y ab"]))
    assert list(np.diff(words.bounds)) == [2, 0, 0, 2] and words.hashes[0] == words.hashes[3]
    assert len(re.findall(r"[^\x20\x09-\x0D]+", "x y ab")) == 2
