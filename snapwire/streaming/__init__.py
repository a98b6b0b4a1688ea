"""Structured Streaming jobs: publishing snapshot files and de-duplicating delivery receipts."""
