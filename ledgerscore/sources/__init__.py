"""Readers and writers: raw logs, the second indexer's export, JSON drops and saved results."""
