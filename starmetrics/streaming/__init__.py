"""Streaming updates to stored results. Late-arriving rows are never dropped."""
