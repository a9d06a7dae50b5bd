"""Incremental jobs on Structured Streaming.

Each job reads its input table as a file stream, keeps its progress in a checkpoint folder
and writes its state as versioned tables from ``foreachBatch``: micro-batch ``n`` writes
version ``n`` in full, so a replayed batch rewrites the same files and a restart resumes
from the last committed batch without losing or repeating rows.
"""
