"""Data sources: stored tables, the HTTP API, recorded responses and response parsing."""
