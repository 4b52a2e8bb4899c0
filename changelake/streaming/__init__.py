"""Structured Streaming jobs. See ``sql/`` for the queries used to cross-check their results."""
