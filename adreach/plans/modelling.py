"""Jobs building text features and fitting, scoring and recording models."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adreach.features.terms import char_ngrams, word_ngrams
from adreach.features.tfidf import fit_vocabulary, idf_column, term_counts, term_stats, vector_entries
from adreach.functions.text import TEXT_STAT_NAMES, length_bucket, remove_stopwords, sponsor_prefix, text_stats, without_tags, word_count
from adreach.operators.convert import FLAT_COLUMNS, normalise_api_records
from adreach.operators.ingest import whole_first_copies
from adreach.operators.prepare import TEST, TRAIN, VAL, prepare_ads, select_split
from adreach.operators.scoring import score
from adreach.operators.sponsors import lookup_sponsor_mean
from adreach.plans import experiments as ex
from adreach.plans.baselines import save_runs
from adreach.plans.preparation import modelling_table, stored_prepared
from adreach.session import work_path
from adreach.sources.processed import read_processed, write_processed_table
from adreach.sources.tables import read_table

RECORD_COLUMNS = "spearman double, rmse double, runtime_seconds double, n_train bigint, n_val bigint, model string, tfidf_max_features bigint, ngram_max bigint, alpha double"


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows of the stored prepared table (null text made empty)."""
    return select_split(modelling_table(spark, data_dir, (TRAIN, VAL)), check=False)


def _experiment(spark: SparkSession, data_dir: str) -> ex.Experiment:
    return ex.Experiment(modelling_table(spark, data_dir, (TRAIN, VAL)))


# -- text rewrites and statistics ----------------------------------------------


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("row_no", remove_stopwords("text").alias("text"))


def sponsor_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("row_no", sponsor_prefix("text", "sponsor").alias("text_out"))


def length_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("row_no", word_count("text").cast("int").alias("words"), length_bucket("text").alias("text_out"))


def text_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = text_stats("text")
    return _rows(spark, data_dir).select("row_no", *[stats[n].alias(n) for n in TEXT_STAT_NAMES])


# -- terms, vocabulary and weights ------------------------------------------------


def word_ngrams_job(spark: SparkSession, data_dir: str, n_max: int = 2) -> DataFrame:
    docs = _rows(spark, data_dir).select("row_no", word_ngrams("text", n_max).alias("terms"))
    return term_counts(docs, "row_no", "terms")


def char_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _rows(spark, data_dir).select("row_no", char_ngrams("text").alias("terms"))
    return term_counts(docs, "row_no", "terms")


def _train_counts(spark: SparkSession, data_dir: str, n_max: int = 2) -> tuple[DataFrame, int]:
    train = _rows(spark, data_dir).filter(F.col("split") == TRAIN).select("row_no", word_ngrams("text", n_max).alias("terms"))
    return term_counts(train, "row_no", "terms"), train.count()


def fit_vocabulary_job(spark: SparkSession, data_dir: str, max_features: int = 5000, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    counts, n = _train_counts(spark, data_dir)
    return fit_vocabulary(term_stats(counts), n, max_features, min_df, max_df)


def fit_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, n = _train_counts(spark, data_dir)
    vocab = fit_vocabulary(term_stats(counts), n, 5000, 2, 0.95)
    return vocab.select("term", idf_column("df", n).alias("idf"))


def tfidf_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    model = exp.fit_tfidf(ex.BASELINE)
    counts = term_counts(exp.docs(ex.BASELINE.text), "row_no", "terms")
    return model.weights(counts, "row_no")


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the assembled vector: TF-IDF block, five statistics, top-sponsor flag."""
    exp = _experiment(spark, data_dir)
    cfg = replace(ex.BASELINE, blocks=("tfidf", "stats", "flag"))
    model = exp.fit_tfidf(cfg)
    feats, _ = exp.assembled(cfg, model)
    tfidf_long = vector_entries(exp.tfidf_features(cfg, model)[0], "row_no", "tfidf").filter("value > 0")
    v = model.size
    extra_cols = list(TEXT_STAT_NAMES) + ["is_top"]
    extras = feats.select(
        "row_no", F.posexplode(F.array(*[F.col(c).cast("double") for c in extra_cols])).alias("offset", "value")
    ).select("row_no", (F.lit(v) + F.col("offset")).cast("int").alias("feature"), "value")
    return tfidf_long.unionByName(extras.filter(F.col("value") != 0))


# -- models -------------------------------------------------------------------------


def _predictions(preds: DataFrame) -> DataFrame:
    return preds.select("row_no", F.col("prediction").cast("double").alias("prediction"))


def ridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    return _predictions(exp.ridge_predictions(ex.BASELINE))


def lasso_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    _, preds = exp.run_linear(replace(ex.WIDE, name="M1", model="lasso", alpha=0.001))
    return _predictions(preds)


def elastic_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    _, preds = exp.run_linear(replace(ex.WIDE, name="M2", model="elasticnet", alpha=0.001))
    return _predictions(preds)


def truncated_svd_job(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Singular values of the training TF-IDF matrix; per-row scores are written as a side output."""
    exp = _experiment(spark, data_dir)
    scored, model = exp.svd(ex.WIDE, k)
    scored.select("row_no", "split", "svd").write.mode("overwrite").parquet(work_path(spark, "svd_scores"))
    rows = [(i + 1, float(s)) for i, s in enumerate(model.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def svd_ridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    scored, _ = exp.svd(ex.WIDE)
    _, preds = exp.run_svd_model(ex.WIDE, scored, "svd_ridge")
    return _predictions(preds)


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    scored, _ = exp.svd(ex.WIDE)
    _, preds = exp.run_svd_model(ex.WIDE, scored, "hist_gbt")
    return _predictions(preds)


# -- recorded runs -------------------------------------------------------------------


def score_text_model(spark: SparkSession, prepared: DataFrame, config: ex.RunConfig = ex.BASELINE) -> tuple[dict, DataFrame]:
    """Fit and score a text model on a prepared table; writes its run record and its prediction table and returns both.

    Raises ``ValueError`` when the table has no training or no validation rows.
    """
    with closing(ex.Experiment(prepared)) as exp:
        record, preds = exp.run_linear(config)
        save_runs(spark, {config.name: record})
        known = prepared.filter(F.col("split") == VAL).select("row_no", "impressions_mid")
        table = preds.join(known, "row_no").select(
            "row_no", "text", "sponsor", "state", "impressions_mid", F.col("label").alias("log_impressions_mid"), "prediction"
        )
        path = work_path(spark, "predictions")
        table.write.parquet(path)
    return record, spark.read.parquet(path)


def _record_frame(spark: SparkSession, record: dict) -> DataFrame:
    cols = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(record[c] for c in cols)], RECORD_COLUMNS)


def run_baseline_job(
    spark: SparkSession, data_dir: str, max_features: int = 5000, ngram_max: int = 2, alpha: float = 1.0, rewrite: ex.Rewrite = None
) -> DataFrame:
    """The record of the baseline text model on the prepared export, or of the same model with other settings."""
    config = replace(ex.BASELINE, max_features=max_features, ngram_max=ngram_max, alpha=alpha, rewrite=rewrite)
    record, _ = score_text_model(spark, modelling_table(spark, data_dir), config)
    return _record_frame(spark, record)


def prediction_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_text_model(spark, modelling_table(spark, data_dir))[1]


def baseline_from_export_job(
    spark: SparkSession, data_dir: str, min_year: int = 2022, max_year: int = 2023, min_text_len: int = 20,
    max_features: int = 5000, ngram_max: int = 2, alpha: float = 1.0, rewrite: ex.Rewrite = None,
) -> DataFrame:
    """Prepare the export (stored by split), then fit, score and record the text model on it."""
    table, _ = stored_prepared(spark, data_dir, min_year=min_year, max_year=max_year, min_text_len=min_text_len)
    config = replace(ex.BASELINE, max_features=max_features, ngram_max=ngram_max, alpha=alpha, rewrite=rewrite)
    record, _ = score_text_model(spark, table, config)
    return _record_frame(spark, record).select("spearman", "rmse", "n_train", "n_val", "model", "tfidf_max_features")


def prepared_from_log(
    spark: SparkSession, log: DataFrame, min_year: int | None = 2022, max_year: int | None = 2023, min_text_len: int = 20
) -> DataFrame:
    """The modelling table of fetched ad records, one row per ad, with the ad's id as ``row_no``.

    The flat table and the modelling table are stored on the way. Empty fields of the flat table count as null.
    """
    flat_path, path = work_path(spark, "flat"), work_path(spark, "processed")
    normalise_api_records(whole_first_copies(log)).select(*FLAT_COLUMNS).write.parquet(flat_path)
    flat = spark.read.parquet(flat_path).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FLAT_COLUMNS])
    table = prepare_ads(flat, "id", min_year, max_year, min_text_len)
    write_processed_table(table.withColumnRenamed("id", "row_no"), path)
    return read_processed(spark, path, id_type=T.StringType())


def baseline_from_log_job(
    spark: SparkSession, data_dir: str, min_year: int = 2022, max_year: int = 2023, min_text_len: int = 20,
    max_features: int = 10000, ngram_max: int = 2, alpha: float = 1.0, rewrite: ex.Rewrite = without_tags,
) -> DataFrame:
    """From fetched ad records to the record of a scored text model, with the caller's settings and text treatment."""
    table = prepared_from_log(spark, read_table(spark, data_dir, "ad_log"), min_year, max_year, min_text_len)
    config = ex.RunConfig("from_log", max_features, ngram_max, alpha, rewrite=rewrite, description="text model of the ad log")
    record, _ = score_text_model(spark, table, config)
    return _record_frame(spark, record).select("spearman", "rmse", "n_train", "n_val", "tfidf_max_features", "ngram_max", "alpha")


def sweep_hyperparameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with closing(_experiment(spark, data_dir)) as exp:
        records = exp.run_all(ex.SWEEP_RUNS)
    save_runs(spark, records)
    rows = [
        (name, r["tfidf_max_features"], r["ngram_max"], r["alpha"], r["min_df"], r["max_df"], r["spearman"], r["rmse"], r["n_train"], r["n_val"])
        for name, r in records.items()
    ]
    return spark.createDataFrame(
        rows,
        "run string, tfidf_max_features bigint, ngram_max bigint, alpha double, min_df bigint, max_df double, "
        "spearman double, rmse double, n_train bigint, n_val bigint",
    )


def compare_text_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with closing(_experiment(spark, data_dir)) as exp:
        records = exp.run_all(ex.TEXT_VARIANT_RUNS)
    save_runs(spark, records)
    rows = [(n, r["spearman"], r["rmse"], r["n_train"], r["n_val"]) for n, r in records.items()]
    return spark.createDataFrame(rows, "run string, spearman double, rmse double, n_train bigint, n_val bigint")


def best_run(records: dict[str, dict], tie: float = 0.0001) -> str:
    """The run with the highest rank correlation; of runs within ``tie`` of it the first listed."""
    scores = {name: -2.0 if r["spearman"] is None else r["spearman"] for name, r in records.items()}
    return next(name for name, s in scores.items() if s >= max(scores.values()) - tie)


def final_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best text model by its validation score, scored once on the test ads beside the baseline and the sponsor mean.

    Everything is fitted on training rows. Only the chosen run is scored on test rows, besides the
    two it is compared with. Raises ``ValueError`` when a split is empty.
    """
    table = select_split(modelling_table(spark, data_dir), (TRAIN, VAL, TEST))
    configs = {cfg.name: cfg for cfg in (*ex.SWEEP_RUNS, *ex.TEXT_VARIANT_RUNS, *ex.MODEL_RUNS, *ex.ABLATION_RUNS)}
    with closing(ex.Experiment(table.filter(F.col("split") != TEST))) as exp:
        found = exp.run_all(cfg for cfg in configs.values() if cfg.model != "svd_ridge")
        found |= {name: exp.run(cfg)[0] for name, cfg in configs.items() if name not in found}
        sizes = exp.n_train, exp.n_val
    first = next(iter(configs))
    chosen = best_run({name: found[name] for name in configs})

    unseen = table.filter(F.col("split") != VAL).withColumn("split", F.when(F.col("split") == TEST, VAL).otherwise(F.col("split")))
    with closing(ex.Experiment(unseen)) as exp:
        tested = {name: exp.run(configs[name])[0] for name in dict.fromkeys((first, chosen))}
        n_test = exp.n_val
    floors = [score(lookup_sponsor_mean(t), ex.Y, "prediction").first().asDict() for t in (table, unseen)]
    scores = {"floor": ("B2", *floors), "baseline": (first, found[first], tested[first]), "best": (chosen, found[chosen], tested[chosen])}
    rows = [
        (role, run, val["spearman"], val["rmse"], test["spearman"], test["rmse"], *sizes, n_test) for role, (run, val, test) in scores.items()
    ]
    records = {f"final_{role}": {**test, "n_train": sizes[0], "n_val": n_test, "description": f"{run} on test ads"} for role, (run, _, test) in scores.items()}
    save_runs(spark, records)
    return spark.createDataFrame(
        rows,
        "role string, run string, val_spearman double, val_rmse double, test_spearman double, test_rmse double, "
        "n_train bigint, n_val bigint, n_test bigint",
    )


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with closing(_experiment(spark, data_dir)) as exp:
        records = exp.run_all(cfg for cfg in ex.MODEL_RUNS if cfg.model != "svd_ridge")
        scored = exp.svd(ex.WIDE)[0].persist()
        try:
            records["M3"], _ = exp.run_svd_model(replace(ex.WIDE, name="M3", axis="model"), scored, "svd_ridge")
            records["M4"], _ = exp.run_svd_model(replace(ex.WIDE, name="M4", axis="model"), scored, "hist_gbt")
        finally:
            scored.unpersist()
    save_runs(spark, records)
    rows = [(n, r["model"], r["spearman"], r["rmse"], r["n_train"], r["n_val"]) for n, r in records.items()]
    return spark.createDataFrame(rows, "run string, model string, spearman double, rmse double, n_train bigint, n_val bigint")


def ablate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with closing(_experiment(spark, data_dir)) as exp:
        tfidf = exp.fit_tfidf(ex.WIDE)
        widths = {cfg.name: exp.assembled(cfg, tfidf)[1] for cfg in ex.ABLATION_RUNS}
        records = exp.run_all(ex.ABLATION_RUNS)
    save_runs(spark, records)
    rows = [(n, widths[n], r["spearman"], r["rmse"], r["n_train"], r["n_val"]) for n, r in records.items()]
    return spark.createDataFrame(rows, "run string, n_features bigint, spearman double, rmse double, n_train bigint, n_val bigint")
