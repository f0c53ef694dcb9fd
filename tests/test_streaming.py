"""Incremental file ingestion processes each file once.

The files are made up for the test.
"""

import tempfile

from tessella.streaming.files import ingest_new_jsonl


def test_only_new_files_are_ingested(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{src}/a.jsonl", "w") as fh:
        fh.write('{"PRONAC": "1"}\n{"PRONAC": "2"}\n')
    ingest_new_jsonl(spark, src, out, ckpt)
    assert spark.read.parquet(f"{out}/records").count() == 2
    with open(f"{src}/b.jsonl", "w") as fh:
        fh.write('{"PRONAC": "3"}\nnot json\n')
    ingest_new_jsonl(spark, src, out, ckpt)
    recs = spark.read.parquet(f"{out}/records")
    assert sorted(r["pronac"] for r in recs.collect()) == ["1", "2", "3"]
    assert [r["line_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]
    ingest_new_jsonl(spark, src, out, ckpt)
    assert spark.read.parquet(f"{out}/records").count() == 3
