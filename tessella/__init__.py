"""tessella: composable Spark jobs for official statistics.

The package turns raw administrative microdata, trade files, spreadsheet cells,
saved time-series responses and JSON-lines records into tidy, checked tables.
Every operator is a ``DataFrame -> DataFrame`` function (or a small job built from
them) that runs on Spark and composes with ``DataFrame.transform``.

Layout:

* ``tessella.functions`` -- column expressions (codes, numbers, periods, text).
* ``tessella.operators`` -- DataFrame operators (filters, joins, aggregates,
  windows, set operations, reshaping of cell tables, quality checks).
* ``tessella.sources`` -- readers (Parquet, CSV, JSON lines, saved series,
  workbooks and ZIP archives decoded on executors).
* ``tessella.sinks`` -- partitioned writes, resumable builds, snapshots,
  provenance records, schema evolution.
* ``tessella.plans`` -- the published jobs, each a function of
  ``(spark, data_dir)`` that reads the input tables and returns a DataFrame.
* ``tessella.streaming`` -- incremental ingestion of new files.
"""

__version__ = "0.1.0"
