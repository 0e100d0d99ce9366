"""Structured Streaming jobs that ingest files from landing folders.

Each job takes a store and its input streams and returns a writer; the caller sets the trigger and
starts it. No job uses a watermark, so late-arriving records are always processed.
"""
