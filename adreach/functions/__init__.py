"""Scalar column rules. Every function maps Columns to a Column and runs as a
native Spark expression (no Python UDF), so it stays inside whole-stage codegen
where Spark allows it."""
