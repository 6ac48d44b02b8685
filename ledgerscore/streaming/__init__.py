"""Structured Streaming jobs that keep audits, daily activity and scores current as the log arrives."""
