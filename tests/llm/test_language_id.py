"""Language identification with held and with joined models, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessella.llm import language_id
from tessella.llm.language_id import _margin, fit_language_models, identify_languages

ALPHABETS = {"aa": "abcdefghij", "bb": "fghijklmno", "cc": "".join(map(chr, range(0x4E00, 0x4F00)))}


def text(lang, seed, words=40):
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choices(ALPHABETS[lang], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark):
    learnt = spark.createDataFrame([(text(lang, i), lang) for lang in ALPHABETS for i in range(15)] + [(None, "aa"), ("a", None)], "text string, lang string")
    odd = [None, "", "12 ..", "A", text("aa", 1), text("aa", 1), text("bb", 2, 40_000), "Жук " * 30]
    texts = [text(lang, i, n) for lang in ALPHABETS for i in range(100, 110) for n in (2, 50)] + odd
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "verdict", "gram", "n")})
    return learnt, asked


def verdicts(docs, models):
    return {r["doc_id"]: r for r in identify_languages(docs, models).select("row.doc_id", "language.*").collect()}


def test_joined_models_give_the_same_verdicts(tables):
    learnt, asked = tables
    held, joined = fit_language_models(learnt), fit_language_models(learnt, held_bytes=0)
    assert held.held is not None and joined.held is None and held.margin == pytest.approx(joined.margin, abs=1e-6)
    one, two = verdicts(asked, held), verdicts(asked, joined)
    assert len(one) == len(two) == asked.count()
    for i, r in one.items():
        assert (r["name"], r["accepted"]) == (two[i]["name"], two[i]["accepted"])
        assert (r["score"], r["gain"]) == pytest.approx((two[i]["score"], two[i]["gain"]), abs=1e-4, nan_ok=True)
    names = [one[i]["name"] for i in range(60)]
    assert names == [lang for lang in ALPHABETS for _ in range(20)]
    assert [one[i]["name"] for i in range(60, 63)] == ["und"] * 3 and not one[67]["accepted"]


def test_repeated_sequences_are_looked_up_once(tables, monkeypatch):
    """Null, empty and repeated texts keep their verdicts, also when a text is scored in many pieces."""
    held = fit_language_models(tables[0]).held
    looked_up, find = [], language_id._find
    monkeypatch.setattr(language_id, "_find", lambda keys, grams: looked_up.append(len(grams)) or find(keys, grams))
    texts = [None, "", "12 ..", text("aa", 1), *[text("bb", 2)] * 200, ""]
    names, scores, gains = held.predict(texts)
    assert names == ["und"] * 3 + ["aa"] + ["bb"] * 200 + ["und"] and max(looked_up) < 600
    monkeypatch.setattr(language_id, "_SCORED_GRAMS", 100)
    again = held.predict(texts)
    assert again[0] == names and again[1] == pytest.approx(scores) and again[2] == pytest.approx(gains, abs=1e-9, nan_ok=True)


def test_empty_tables(spark, tables):
    learnt, asked = tables
    nothing = fit_language_models(learnt.limit(0))
    assert {(r["name"], r["accepted"]) for r in verdicts(asked, nothing).values()} == {("und", False)}
    assert verdicts(asked.limit(0), fit_language_models(learnt, held_bytes=0)) == {}


def test_every_labelled_text_sets_the_margin(spark):
    """One text in 500 begins unlike the others, which is enough to lower the margin."""
    learnt = spark.createDataFrame([("a" + text("aa", i, 2), "aa") for i in range(5_988)] + [("g", "aa")] * 12, "text string, lang string")
    models = fit_language_models(learnt)
    gains = sorted(r[0] for r in identify_languages(learnt, models).select("language.gain").collect())
    assert models.margin == pytest.approx(gains[5]) and models.margin < 0


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_the_margin_has_the_exact_rank(spark, coalesced):
    """Repeated gains count each; many slices give the same as one."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        for n, rank in ((1, 1), (1_000, 1), (1_001, 2), (60_001, 61)):
            gains = [float(i // 7 - n) for i in range(n)]
            assert _margin(spark.range(n).select((F.floor(F.col("id") / 7) - n).cast("double").alias("gain"))) == gains[rank - 1]
        assert _margin(spark.range(0).select(F.col("id").cast("double").alias("gain"))) == 0.0
        assert _margin(spark.range(5).select(F.col("id").cast("double").alias("gain"))) == 0.0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
