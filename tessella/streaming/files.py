"""New JSON-lines files appended to the project records table, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.plans.records import quarantine, records_table
from tessella.sources.feeds import number_lines, text_lines


def ingest_new_jsonl(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Append the records of JSON-lines files that arrived since the last run.

    Well-formed records go to ``<target>/records``, malformed lines to
    ``<target>/quarantine``. The checkpoint remembers which files were
    processed, so a rerun after a failure repeats only unfinished files.
    """
    stream = text_lines(spark.readStream.format("text").load(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        records_table(lines).write.mode("append").parquet(f"{target}/records")
        quarantine(lines).write.mode("append").parquet(f"{target}/quarantine")
        lines.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
