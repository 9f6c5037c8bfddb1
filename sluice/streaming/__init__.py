"""Structured Streaming jobs: message dedup and relay, window totals, folder watching."""
