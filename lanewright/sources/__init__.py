"""Data sources and sinks: input tables, raw responses and persisted job state."""
