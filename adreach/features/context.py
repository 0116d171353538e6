"""Features of an ad's surroundings: who placed it, where and when."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.operators.ingest import utc_date
from adreach.operators.ordering import positions

ELECTIONS = (date(2022, 11, 8), date(2024, 11, 5))


def one_hot(df: DataFrame, train: DataFrame, column: str, out: str) -> tuple[DataFrame, int]:
    """``df`` with a sparse 0/1 vector ``out``: one place for each non-null value of ``column`` in ``train``; and its width.

    Other values are 0 in all places. Values are numbered in a distributed sort and joined back, so
    they may be very many; nothing but their number reaches the driver.
    """
    values = positions(train.select(column).filter(F.col(column).isNotNull()).distinct(), [F.col(column)], "_place").persist()
    size = values.count()
    if not size:
        return df, 0
    encoder = OneHotEncoder(inputCol="_place", outputCol=out, dropLast=True, handleInvalid="keep")
    model = encoder.fit(df.sparkSession.createDataFrame([(size - 1.0,)], "_place double"))
    placed = df.join(values, column, "left").withColumn("_place", F.coalesce(F.col("_place") - 1, F.lit(size)).cast("double"))
    return model.transform(placed).drop("_place"), size


def date_features(c: str) -> dict[str, Column]:
    """Seven 0/1 columns for the UTC weekday, and the years (of 365 days) to the next election; all 0 for null."""
    day = utc_date(c)
    ahead = F.coalesce(*[F.when(day <= F.lit(e), F.datediff(F.lit(e), day) / 365.0) for e in ELECTIONS], F.lit(0.0))
    weekdays = {f"weekday_{i}": F.coalesce((F.weekday(day) == i).cast("double"), F.lit(0.0)) for i in range(7)}
    return {**weekdays, "to_election": ahead}
