"""Incremental jobs on Structured Streaming: file landing, de-duplication,
price bars and order cleaning, each resumable from a checkpoint."""
