"""Structured Streaming jobs: live activity, first-arrival dedup, archive
landing, line parsing and the incremental warehouse load."""
