"""Structured Streaming jobs over the posting ledger as it arrives."""
