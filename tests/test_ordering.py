from pyspark.sql import functions as F

from adreach.operators.ordering import spread


def test_rows_of_one_large_file_are_dealt_evenly(spark):
    rows = spread(spark.range(20_000).coalesce(1))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) <= 3000 and sum(sizes) == 20_000
