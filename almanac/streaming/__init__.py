"""Structured Streaming jobs over landing page and exchange-rate tables."""
