"""Incremental ingestion of newly arrived files.

The domain has no continuous streams: a refresh is a rerun over new files.
Structured Streaming's file source with an ``availableNow`` trigger gives
exactly that: each run processes only the files not yet recorded in its
checkpoint, then stops.
"""
