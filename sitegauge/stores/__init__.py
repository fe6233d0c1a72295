"""Crash-safe stored tables that are updated incrementally, batch by batch."""
