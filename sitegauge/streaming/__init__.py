"""Structured Streaming jobs that process reports, failures and fetches as they arrive."""
