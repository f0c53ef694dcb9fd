"""Corpus operators on small texts made up for the tests."""

from itertools import combinations

import numpy as np


def test_masks_fit_between_any_replaced_fifth():
    from tessella.llm.decontamination import MASKS
    for length in range(12, 24):
        replaced = np.array([sum(1 << at for at in places) for places in combinations(range(length), length // 5)])
        hit = np.zeros(len(replaced), bool)
        for mask in MASKS:
            for shift in range(length - len(mask) + 1):
                hit |= replaced & (int(mask[::-1], 2) << shift) == 0
        assert hit.all(), length


def test_short_benchmark_items_with_replaced_words(spark):
    from tessella.llm.decontamination import benchmark_overlaps
    item = [f"w{i}" for i in range(15)]
    places = [(), *combinations(range(15), 1), *combinations(range(15), 2), *combinations(range(15), 3)]
    docs = [(n, " ".join(["before"] * 30 + ["other" if i in gone else w for i, w in enumerate(item)] + ["after"] * 30))
            for n, gone in enumerate(places)]
    docs.append((-1, " ".join(["before"] * 30 + item[:9] + ["after"] * 30)))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(len(places)))
    assert next((r["start_word"], r["end_word"], r["n_equal"]) for r in found if r["doc_id"] == 0) == (30, 45, 15)


def test_overlap_goes_on_after_a_long_replaced_stretch(spark):
    from tessella.llm.decontamination import benchmark_overlaps
    item = [f"w{i}" for i in range(224)]
    quoted = ["before"] * 30 + item[:100] + ["other"] * 24 + item[124:] + ["after"] * 30
    found = benchmark_overlaps(spark.createDataFrame([(1, " ".join(quoted)), (2, None), (3, " ".join(item[:11]))], "doc_id long, text string"),
                               spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 30, 254, 200)]
