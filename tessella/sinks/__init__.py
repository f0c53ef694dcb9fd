"""Sinks and table maintenance: partitioned writes, resumable builds, snapshots,
provenance records and schema evolution."""
