"""Structured Streaming forms of the jobs: upsert sinks, restartable from a checkpoint."""
