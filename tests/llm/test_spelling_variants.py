"""Spelling variants against brute force, on words made up for the tests."""

import random

from pyspark.sql import functions as F

from tessella.llm.spelling_variants import letter_runs, near_words, single_edits, spelling_variants


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(n: int, letters: str, sizes: range) -> list[str]:
    rnd = random.Random(n)
    return sorted({"".join(rnd.choices(letters, k=rnd.choice(sizes))) for _ in range(n)})


def test_tile_finds_exactly_the_single_edits():
    words = some_words(300, "abc\U0001E900", range(1, 9)) + ["x" * 5000, "x" * 5001, "x" * 2500 + "y" + "x" * 2500]
    got = {frozenset((words[a], words[b])) for a, b in single_edits(words)}
    assert got == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_small_tiles_find_all_pairs(spark):
    # Few letters and tiles of eight words, so that many words share a part and are compared in several tiles.
    words = some_words(700, "ab", range(3, 11)) + some_words(300, "abcdefgh", range(1, 8))
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(dict.fromkeys(words))], "word string, n long")
    rows = near_words(table, tile_words=8).collect()
    got = {(r["a"], r["b"]) for r in rows}
    assert len(rows) == len(got) == len({frozenset(p) for p in got})
    assert {frozenset(p) for p in got} == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_forms_and_roots(spark):
    counts = {"harbour": 40, "harbor": 20, "harbr": 3, "harboré": 3, "planet": 9, "plant": 9, "plane": 4, "abcd": 50, "solitary": 2}
    docs = spark.createDataFrame([(i, f"{w.upper() if w.isascii() else w}, 12") for i, (w, n) in enumerate(counts.items()) for _ in range(n)] + [(None, None), (1, "")],
                                 "doc_id long, text string").withColumns({c: F.lit(1) for c in ("word", "n", "part", "root")})
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(letter_runs(docs)).collect()}
    assert got == {"harbour": (None, "harbour", 40, 1, None), "harbor": ("harbour", "harbour", 20, 3, 40),
                   "harbr": ("harbor", "harbour", 3, 1, 20), "harboré": ("harbor", "harbour", 3, 1, 20),
                   "planet": (None, "planet", 9, 2, None), "plant": (None, "plant", 9, 2, None), "plane": ("planet", "planet", 4, 2, 9)}
    assert spelling_variants(letter_runs(docs.limit(0))).isEmpty()
