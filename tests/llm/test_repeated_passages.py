"""Repeated passages in documents made up for the test."""

from pyspark.sql import functions as F


def test_words_before_a_very_frequent_passage(spark):
    from tessella.llm.repeated_passages import repeated_passages
    from tessella.llm.words import split_words, window_hashes
    import pyarrow as pa
    rest = " ".join(f"p{i}" for i in range(37))
    # A first word that makes the passage's beginning the selected place, so that all documents share one suffix.
    starts = [f"s{i} {rest}" for i in range(3_000)]
    passage = min(starts, key=lambda t: window_hashes(split_words(pa.array([t])).hashes, 8)[0])
    number = lambda i: F.concat(F.lit("x"), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1 << 30)).cast("string"))
    pair = lambda i: F.when(F.col("id") < 400, F.concat_ws("-", F.lit("b"), F.floor(F.col("id") / 2), F.lit(i))).otherwise(number(i))
    docs = spark.range(600_000).repartition(16).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *(number(i) for i in range(8)), *(pair(i) for i in range(10, 22)), F.lit(passage), number(30), number(31)).alias("text"))
    assert {r["doc_id"] for r in repeated_passages(docs).select("doc_id").collect()} == set(range(400))


def _brute_force(texts: dict, n: int) -> set:
    """Every (document, word) inside a run of ``n`` words that another document holds too."""
    holders = {}
    words = {i: t.lower().split() for i, t in texts.items()}
    for i, w in words.items():
        for at in range(len(w) - n + 1):
            holders.setdefault(tuple(w[at:at + n]), set()).add(i)
    return {(i, at + k) for i, w in words.items() for at in range(len(w) - n + 1)
            if len(holders[tuple(w[at:at + n])]) > 1 for k in range(n)}


def test_equals_brute_force_around_one_frequent_text(spark):
    """Documents around one common text share different numbers of words before and after it."""
    import random
    from tessella.llm.repeated_passages import repeated_passages
    rng = random.Random(5)
    common = [f"c{i}" for i in range(36)]
    texts = {}
    for doc in range(300):
        before, after = [f"b{i}" for i in range(20)], [f"a{i}" for i in range(20)]
        for side in (before, after):
            for _ in range(rng.choice((1, 1, 2, 3))):
                side[rng.randrange(20)] = f"x{rng.randrange(6)}"
        texts[doc] = " ".join(["Start", str(doc), *before, *common, *after, "end", str(doc)])
    texts[300], texts[301] = "again " * 120, "again " * 70
    texts[302] = f"{texts[7]} only {texts[7]}"
    texts[303], texts[304] = " ".join(f"w{i}" for i in range(49)), " ".join(f"w{i}" for i in range(49))
    rows = [*texts.items(), (305, None), (306, ""), (7, texts[7])]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {(r.doc_id, at) for r in found for at in range(r.start_word, r.end_word)} == _brute_force(texts, 50)
    assert all(r.other_id != r.doc_id for r in found)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
