import pytest

from adreach.operators import runs

CATALOG = [
    ("base", "00", "baseline", "5k", "vocabulary size"), ("again", "01", "baseline", "5k", "vocabulary size"),
    ("ten", "C10", "ten", "10k", "vocabulary size"), ("two", "C2", "two", "5k", "vocabulary size"),
    ("model", "M1", "lasso", "lasso", "model"), ("lost", "M2", "lost", "trees", "model"),
]
METRICS = [
    ("base", 0.4, 1.5, 10.0, 70, 15, None, 5000, None, None, None), ("again", 0.9, 0.1, 1.0, 70, 15, "ridge", 5000, 2, 1.0, "later copy"),
    ("ten", 0.5, 1.25, 20.0, 70, 15, "ridge", 10000, 1, 0.1, "wide"), ("two", 0.5, 1.123449, 5.0, 70, 15, "ridge", 5000, 2, 1.0, ""),
    ("model", None, 1.75, None, 70, 15, "lasso", 5000, 2, 0.001, ""), ("unlisted", 0.99, 0.1, 1.0, 1, 1, "ridge", 1, 1, 1.0, ""),
]


@pytest.fixture(scope="module")
def matrix(spark):
    catalog = spark.createDataFrame(CATALOG, "artifact_dir string, exp_id string, label string, axis_label string, controlled_variable string")
    metrics = spark.createDataFrame(
        METRICS, "run_dir string, spearman double, rmse double, runtime_seconds double, n_train long, n_val long, model string, "
        "tfidf_max_features long, ngram_max long, alpha double, description string")
    return runs.experiment_matrix(catalog, metrics).cache()


def test_one_row_per_label_with_defaults(matrix):
    rows = {r["exp_id"]: r.asDict() for r in matrix.collect()}
    assert rows.keys() == {"00", "C10", "C2", "M1"}
    assert rows["00"] == {
        "exp_id": "00", "label": "baseline", "controlled_variable": "vocabulary size", "axis": "5k", "model": "ridge", "tfidf_max_features": 5000,
        "ngram_max": 2, "alpha": 1.0, "spearman": 0.4, "rmse": 1.5, "runtime_s": 10.0, "n_train": 70, "n_val": 15, "description": "",
    }
    assert rows["C2"]["rmse"] == 1.1234


def test_differences_from_the_reference_run(matrix):
    got = {r["exp_id"]: (r["d_spearman"], r["d_rmse"], r["runtime_ratio"]) for r in runs.compare_runs(matrix).collect()}
    assert got["00"] == (0.0, 0.0, 1.0)
    assert got["C10"] == pytest.approx((0.1, -0.25, 2.0))
    assert got["M1"] == (None, 0.25, None)
    missing = runs.compare_runs(matrix, ref="99").collect()
    assert len(missing) == 4 and all(r["d_rmse"] is None for r in missing)


def test_series_follows_axis_and_number(matrix):
    got = sorted((r["pos"], r["exp_id"], r["spearman"], r["ref_rmse"]) for r in runs.metric_series(matrix).collect())
    first = got[0][0]
    assert [(p - first, *rest) for p, *rest in got] == [(0, "C2", 0.5, 1.5), (1, "C10", 0.5, 1.5), (2, "M1", 0.0, 1.5)]


def test_best_scores_per_size_and_axis(matrix):
    assert sorted(map(tuple, runs.vocabulary_curve(matrix).collect())) == [(5000, 2, 0.5, 1.1234), (10000, 1, 0.5, 1.25)]
    best = {r["controlled_variable"]: (r["exp_id"], r["n_runs"]) for r in runs.best_run_per_axis(matrix).collect()}
    assert best == {"vocabulary size": ("C2", 3), "model": ("M1", 1)}
