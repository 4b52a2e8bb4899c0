"""Readers for change streams, stored logs, database dumps and CSV exports."""
