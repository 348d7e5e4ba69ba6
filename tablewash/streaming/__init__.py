"""Structured Streaming jobs: the change feed and landing export files.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder (so a restarted job neither loses nor repeats input),
and writes to a file table.  Run them with any trigger; tests use
``availableNow`` to drain the folder and stop.
"""
