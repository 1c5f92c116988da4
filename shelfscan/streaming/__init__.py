"""Structured Streaming jobs that keep tables and folders up to date as rows arrive."""
