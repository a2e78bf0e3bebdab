"""Readers and writers: raw export, transaction topic, append-only logs, model tables."""
