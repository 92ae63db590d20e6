"""Streaming jobs that incrementally update tables from transactions, cards and loans."""
