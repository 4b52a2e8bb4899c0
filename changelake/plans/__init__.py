"""Batch jobs composed from the operators. The SQL used to cross-check them is in ``sql/``."""
