"""Structured Streaming jobs.

Each job reads a stored table (or a watched folder) as a stream, keeps its
result in a sink made of numbered snapshots (one per micro-batch, written with
``foreachBatch``), and records progress in a checkpoint folder, so a restart
resumes where it stopped and a replayed micro-batch rewrites the same snapshot
instead of applying its rows twice.
"""
