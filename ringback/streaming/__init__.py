"""Structured Streaming jobs that incrementally update tables as source rows arrive.

Dialler exports can arrive months late and must still be processed, so no job sets a watermark.
Each job either keeps its state on disk or merges each micro-batch into the existing rows for the
affected keys. Tables track their last batch ID, so replaying a batch after a restart is idempotent.
"""
