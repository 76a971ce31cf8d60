"""Incremental payment jobs on Structured Streaming.

Each job reads newly arriving Parquet files from a landing folder with a
declared schema, keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point without losing or double counting rows.
"""
