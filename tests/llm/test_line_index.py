"""The line index against a fresh one and against plain counting, on lines made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tessella.llm.line_dedup import add_documents, delete_documents, document_lines, drop_repeated_lines, index_documents, new_index

SCHEMA = "doc_id long, text string"


def test_additions_and_deletions_leave_the_counts_of_a_fresh_index(spark):
    rnd = random.Random(2)
    lines = [f"A made-up line with the number {i:04d}" for i in range(400)]
    held, index, next_id = {}, new_index(spark, 2, mark_bits=5), 0   # 5 bits: many lines look known that aren't
    for step in range(4):
        new = {next_id + i: "\n".join(rnd.sample(lines, 6)) for i in range(40)}
        next_id += 40
        held |= new
        index = add_documents(index, spark.createDataFrame(list(new.items()), SCHEMA))
        gone = rnd.sample(sorted(held), 30)
        index = delete_documents(index, spark.createDataFrame([(i, None) for i in [*gone, 10_000]], SCHEMA))
        for i in gone:
            del held[i]
        fresh = add_documents(new_index(spark, 2), spark.createDataFrame(list(held.items()), SCHEMA))
        counts = lambda i: sorted(map(tuple, i.counts.select("shard", "key", "n_docs", "last_doc").collect()))
        assert counts(index) == counts(fresh), step


def _expected(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_documents_match_plain_counting(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = document_lines(spark, odd).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == _expected([tuple(r) for r in rows]) and len(got) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumns({c: F.lit(1) for c in ("drop", "changed", "key")})
    assert drop_repeated_lines(docs, index_documents(docs)).isEmpty()
