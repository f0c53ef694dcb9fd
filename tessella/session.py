"""Session helpers: table access and the shared working location."""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tessella", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is pinned so that dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor reaches.
    Only a local-mode session without the setting gets a fresh private folder,
    which is then also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Intermediate tables stored by ``materialize`` inside the innermost open ``intermediates`` scope.
_STORED: contextvars.ContextVar[list | None] = contextvars.ContextVar("tessella_stored", default=None)


def materialize(df: DataFrame, name: str, rebalance: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint and survives lost
    executors, but computes ``df`` once (an eager ``checkpoint()`` computes it
    twice unless it is also cached), and later readers get column pruning and
    filter pushdown on the stored table. ``rebalance`` suits a filtered scan:
    without it every input task writes its own small file; with it adaptive
    execution gathers the rows into files of its advisory size. Inside an
    :func:`intermediates` scope the table is removed when the scope closes.
    """
    path = scratch_location(df.sparkSession, name)
    stored = _STORED.get()
    if stored is not None:
        stored.append(path)  # registered first, so a failed write leaves nothing behind either
    (df.hint("rebalance") if rebalance else df).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def intermediates(spark: SparkSession):
    """Remove, on exit, the intermediate tables this run stored inside the scope.

    Only folders created by :func:`materialize` within the scope (each under a
    fresh, unique name) are removed; nothing that came from an argument, a
    setting or the data is touched. Frames returned from the scope must not
    read those tables, so jobs open it around their intermediate steps and
    return frames read from their published output.
    """
    stored: list = []
    token = _STORED.set(stored)
    try:
        yield
    finally:
        _STORED.reset(token)
        for path in stored:
            fs, hpath = file_system(spark, path)
            fs.delete(hpath, True)


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
