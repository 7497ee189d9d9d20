"""Restartable Structured Streaming refreshes over landed files."""
