"""Batch jobs that run operators against a ``Store``. Each is safe to interrupt and rerun."""
