"""Schema evolution of a stored, versioned table.

A table root holds versions ``version=N``, each with only the partitions that
were written to it; a reader takes every partition from the newest version that
has it. When the incoming column set equals the stored one, incoming partitions
replace their own partitions in the current version. When it differs, the
default is to fail naming the added and removed columns; on request the incoming
partitions start a new version with the union of both column sets (missing
columns NULL). Stored rows are never rewritten for that, and the table stays
readable as of every earlier version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessella.session import file_system
from tessella.sinks.parquet import committed_partitions, write_partitioned


class SchemaDriftError(ValueError):
    """Incoming and stored column sets differ and evolution was not requested."""


def versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(v) for v in committed_partitions(spark, root, "version"))


def _partitions(fs, folder, inside: str = "") -> list[str]:
    """Paths of the innermost ``column=value`` folders below ``folder``, relative to it (names only, no data read)."""
    below = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    if not below:
        return [inside] if inside else []
    return [leaf for path in below for leaf in _partitions(fs, path, f"{inside}/{path.getName()}")]


def current_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The table as of ``version`` (the newest by default); None if it has no partitions."""
    seen: set[str] = set()
    parts = []
    for v in reversed(versions(spark, root)):
        if version is not None and v > version:
            continue
        base = f"{root}/version={v}"
        own = [p for p in _partitions(*file_system(spark, base)) if p not in seen]
        seen.update(own)
        if own:
            parts.append(spark.read.option("basePath", base).parquet(*(base + p for p in own)))
    return reduce(lambda old, new: old.unionByName(new, allowMissingColumns=True), reversed(parts)) if parts else None


def column_drift(stored: list[str], incoming: list[str]) -> tuple[list[str], list[str]]:
    """``(added, removed)`` column names, in the order they appear."""
    return [c for c in incoming if c not in stored], [c for c in stored if c not in incoming]


def store_with_schema_check(spark: SparkSession, incoming: DataFrame, root: str, by: list[str],
                            on_drift: str = "fail") -> dict:
    """Store ``incoming`` under ``root``; returns a report of what happened.

    A new version is written to its own folder, whose partitions appear only
    once the write is committed, so a failure part-way never damages what is read.
    """
    vs = versions(spark, root)
    stored = current_version(spark, root)
    if stored is None:
        new = vs[-1] + 1 if vs else 1
        write_partitioned(incoming, f"{root}/version={new}", by, cluster="balanced")
        return {"action": "created", "version": new, "added": [], "removed": []}
    added, removed = column_drift(stored.columns, incoming.columns)
    if not added and not removed:
        write_partitioned(incoming.select(*stored.columns), f"{root}/version={vs[-1]}", by, cluster="balanced")
        return {"action": "replaced_partitions", "version": vs[-1], "added": [], "removed": []}
    if on_drift != "evolve":
        raise SchemaDriftError(f"columns added: {added}; columns removed: {removed}")
    evolved = stored.limit(0).unionByName(incoming, allowMissingColumns=True)
    write_partitioned(evolved, f"{root}/version={vs[-1] + 1}", by, cluster="balanced")
    return {"action": "evolved", "version": vs[-1] + 1, "added": added, "removed": removed}
