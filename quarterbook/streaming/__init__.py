"""Structured Streaming jobs: ledger lines and expense exports consumed as they arrive."""
