"""Attach the values of a one-row result (a global aggregate) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with each column of ``one_row`` as a typed literal.

    ``one_row`` must be a global aggregate or similar, of exactly one row by
    construction; it is computed once and its values travel inside the plan, so
    no join is needed. An empty ``one_row`` attaches nulls.
    """
    row = one_row.first()
    return df.select(
        "*", *[F.lit(row[f.name] if row is not None else None).cast(f.dataType).alias(f.name) for f in one_row.schema.fields]
    )
