"""Structured Streaming jobs: live feed, incremental aggregates and stateful views."""
