import numpy as np
from pyspark.ml.linalg import Vectors

from adreach.models.blocks import BLOCK_ROWS, row_blocks, summed_matrix, task_count, times, transpose_times


def test_a_large_partition_becomes_several_blocks(spark):
    n = BLOCK_ROWS + 10
    rows = [(Vectors.sparse(3, [1], [float(i)]) if i % 2 else Vectors.dense([float(i), 0.0, 1.0]), float(i)) for i in range(n)]
    blocks = row_blocks(spark.createDataFrame(rows, ["features", "label"]).coalesce(1), "features", 3, "label")
    found = blocks.collect()
    blocks.unpersist()
    assert len(found) > 1 and max(len(b[3]) for b in found) <= BLOCK_ROWS
    got = np.concatenate([times(b, np.array([1.0, 10.0, 100.0])) for b in found])
    assert np.allclose(got, [10.0 * i if i % 2 else i + 100.0 for i in range(n)])
    assert np.allclose(np.concatenate([b[3] for b in found]), np.arange(n))


def test_each_core_gets_one_task_and_products_add_up(spark):
    X = np.random.default_rng(2).random((60, 7)) * (np.arange(60) % 4 > 0)[:, None]  # every fourth row is empty
    cores = spark.sparkContext.defaultParallelism
    df = spark.createDataFrame([(Vectors.dense(x),) for x in X.tolist()], ["features"]).repartition(2 * cores)
    blocks = row_blocks(df, "features", 7)
    assert blocks.getNumPartitions() == cores
    m = np.arange(21.0).reshape(7, 3)
    found = summed_matrix(blocks, (7, 3), lambda b: transpose_times(b, times(b, m), 7))
    blocks.unpersist()
    assert np.allclose(found, X.T @ X @ m)


def test_tasks_fill_the_cores_and_stay_bounded():
    assert [task_count(parts, 12) for parts in (0, 5, 16, 28, 48, 49, 168)] == [0, 5, 12, 12, 12, 24, 48]


def test_fits_at_the_same_time_share_the_cores(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i)]),) for i in range(20)], ["features"]).repartition(4)
    blocks = row_blocks(df, "features", 1, fits=2)
    assert blocks.getNumPartitions() == max(1, spark.sparkContext.defaultParallelism // 2)
    assert sum(len(b[0]) for b in blocks.collect()) == 20
    blocks.unpersist()
