"""Structured Streaming jobs: incremental fine loading and running monthly totals."""
