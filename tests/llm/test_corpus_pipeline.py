"""Stages of the corpus pipeline on documents made up for the test."""

import tempfile


def test_only_the_judged_document_goes(spark):
    from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    docs = spark.createDataFrame([(1, text("a")), (None, text("a") + " more"), (None, text("b")), (None, text("c")),
                                  (2, text("d")), (2, text("e")), (None, None)], "doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "")
    assert {r["text"] for r in left.collect()} == {text("a"), text("b"), text("c"), text("d"), text("e"), None}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, text("c", 20)), (2, text("d", 20))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    assert {r["text"] for r in drop_benchmark_leaks(spark, left, root).collect()} == {text("a"), text("b"), text("e"), None}


def test_language_stage_keeps_rare_texts_of_a_labelled_language(spark):
    from corpus_pipeline import keep_languages
    word = lambda i: "a" + "".join("abcdefghij"[int(d)] for d in str(i * 7919 + 10_000))
    docs = spark.createDataFrame([(i, word(i), "aa") for i in range(5_988)] + [(-i, "g", "aa") for i in range(1, 13)] + [(None, "12 ..", None)],
                                 "doc_id long, text string, lang string")
    left = keep_languages(spark, docs, "")
    assert left.count() == 6_000 and left.where("text = 'g'").count() == 12


def test_language_stage_drops_exactly_the_texts_below_the_margin(spark):
    """The 20th lowest of 20,000 gains is the margin: the 19 texts below it go, the one on it stays."""
    from corpus_pipeline import keep_languages
    word = lambda i: "a" + "".join("abcdefghij"[int(d)] for d in str(i * 7919 + 10_000))
    rare = ["ghij"[i % 4] + word(i)[1:1 + i % 7] for i in range(1, 41)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate([word(i) for i in range(19_960)] + rare)],
                                 "doc_id long, text string, lang string")
    left = {r["text"] for r in keep_languages(spark, docs, "").where("doc_id >= 19960").collect()}
    assert len(set(rare)) == 39 and len(set(rare) - left) == 18 and "jddh" in left
