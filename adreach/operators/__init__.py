"""Relational steps: ``DataFrame -> DataFrame`` functions, column names as parameters."""
