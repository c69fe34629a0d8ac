"""Structured Streaming jobs that keep a ``Store`` up to date.

No job sets a watermark, so late, out-of-order and duplicate rows are all processed. Spark replays
an interrupted batch from its checkpoint, and the store skips writes that were already committed.
"""
