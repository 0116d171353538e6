"""Jobs that explain the text model: its margin of error, its terms, what it gains from context and from seen texts."""

from __future__ import annotations

from contextlib import closing

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.features.terms import word_ngrams
from adreach.features.tfidf import kept_terms, term_counts
from adreach.functions.parsing import first_body
from adreach.functions.text import clean_text, length_tag, word_count
from adreach.models.bootstrap import interval, resampled_correlations
from adreach.models.ridge import fit_ridge_cg
from adreach.operators.ordering import positions
from adreach.operators.prepare import TRAIN, VAL
from adreach.operators.scoring import score, score_groups
from adreach.operators.sponsors import lookup_sponsor_mean, sponsor_ad_counts
from adreach.plans import experiments as ex
from adreach.plans.baselines import save_runs
from adreach.plans.modelling import score_text_model
from adreach.plans.preparation import modelling_table
from adreach.session import work_path
from adreach.sources.ads import flatten_api_pages
from adreach.sources.tables import read_table

EXACT = 1e-10
VOCABULARY_SIZES = (1000, 2500, 5000, 10000, 25000, 50000)


def score_intervals_job(spark: SparkSession, data_dir: str, resamples: int = 500, seed: int = 42) -> DataFrame:
    """95 percent bootstrap intervals of four models' rank correlations, and of their lead over the baseline."""
    table = modelling_table(spark, data_dir, (TRAIN, VAL))
    runs = {cfg.name: cfg for cfg in (*ex.SWEEP_RUNS, *ex.TEXT_VARIANT_RUNS) if cfg.name in ("00", "C6", "P2")}
    wide = lookup_sponsor_mean(table).select("row_no", ex.Y, F.col("prediction").alias("B2"))
    with closing(ex.Experiment(table)) as exp:
        for name, cfg in runs.items():
            wide = wide.join(exp.run(cfg)[1].select("row_no", F.col("prediction").alias(name)), "row_no")
        wide = wide.checkpoint()
    names = ["B2", *runs]
    whole = {name: score(wide, ex.Y, name).first()["spearman"] for name in names}
    found = resampled_correlations(wide, "row_no", ex.Y, names, resamples, seed)
    base = found[:, names.index("00")]
    rows = []
    for i, name in enumerate(names):
        lead = None if whole[name] is None or whole["00"] is None else whole[name] - whole["00"]
        rows.append((name, whole[name], *interval(found[:, i]), lead, *interval(found[:, i] - base)))
    return spark.createDataFrame(rows, "run string, spearman double, low double, high double, lead double, lead_low double, lead_high double")


def add_context_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the text model with sponsor, state and delivery date added, and of these alone.

    Predictions are rounded to 4 decimals for the rank correlation, so that equal ads tie.
    """
    records, rows = {}, []
    with closing(ex.Experiment(modelling_table(spark, data_dir, (TRAIN, VAL)))) as exp:
        for cfg in ex.CONTEXT_RUNS:
            train, val, width = exp.split_features(cfg)
            fitted = fit_ridge_cg(train, width, "features", "label", cfg.alpha)
            preds = fitted.predict(val).select("label", "prediction").persist()
            ranked = score(preds.withColumn("prediction", F.round("prediction", 4)), "label", "prediction").first()["spearman"]
            error = score(preds, "label", "prediction").first()["rmse"]
            preds.unpersist()
            records[f"context_{cfg.name}"] = {"spearman": ranked, "rmse": error, "n_train": exp.n_train, "n_val": exp.n_val, "model": cfg.model, "axis": cfg.axis}
            rows.append((cfg.name, width, ranked, error, exp.n_train, exp.n_val))
    save_runs(spark, records)
    return spark.createDataFrame(rows, "run string, n_features bigint, spearman double, rmse double, n_train bigint, n_val bigint")


def split_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the baseline over validation ads whose text training ads have too, over the others, and over all."""
    table = modelling_table(spark, data_dir)
    predictions = score_text_model(spark, table)[1]
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    known = table.filter(F.col("split") == TRAIN).select(key.alias("key")).distinct().withColumn("part", F.lit("seen"))
    marked = predictions.withColumn("key", key).join(known, "key", "left").withColumn("part", F.coalesce("part", F.lit("unseen")))
    parts = marked.select(F.explode(F.array(F.lit("all"), "part")).alias("part"), ex.Y, "prediction")
    found = {r["part"]: r for r in score_groups(parts, "part", ex.Y, "prediction").collect()}
    rows = [(p, found[p]["n"], found[p]["spearman"], found[p]["rmse"]) if p in found else (p, 0, None, None) for p in ("all", "seen", "unseen")]
    return spark.createDataFrame(rows, "part string, n bigint, spearman double, rmse double")


def term_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the baseline weighs each term: ads and distinct sponsors that use it, and the factor it puts on reach."""
    cfg = ex.BASELINE
    with closing(ex.Experiment(modelling_table(spark, data_dir, (TRAIN, VAL)))) as exp:
        tfidf = exp.fit_tfidf(cfg)
        feats, _, width = exp.split_features(cfg, tfidf)
        fitted = fit_ridge_cg(feats, width, "features", "label", cfg.alpha, EXACT)
        rows = [(t, d, float(np.exp(w))) for t, d, w in zip(tfidf.terms, tfidf.doc_freq, fitted.coefficients)]
        vocabulary = spark.createDataFrame(rows, "term string, df bigint, reach_factor double")
        train = exp.docs(cfg.text).filter(F.col("split") == TRAIN)
        used = term_counts(train, "row_no", "terms", ("sponsor",)).groupBy("term").agg(F.countDistinct("sponsor").alias("n_sponsors"))
        found = vocabulary.join(used, "term").select("term", "df", "n_sponsors", "reach_factor").checkpoint()
    return found


def residuals_by_sponsor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the baseline per sponsor and length of the text; sponsors without training ads have 0 of them."""
    table = modelling_table(spark, data_dir)
    predictions = score_text_model(spark, table)[1].withColumn("bucket", length_tag(word_count("text")))
    errors = predictions.groupBy("sponsor", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ex.Y).alias("mean_y"), F.avg("prediction").alias("mean_prediction"),
        F.avg(F.col(ex.Y) - F.col("prediction")).alias("mean_residual"), F.sqrt(F.avg(F.pow(F.col(ex.Y) - F.col("prediction"), 2))).alias("rmse"),
    )
    counts = sponsor_ad_counts(table).withColumnRenamed("n", "train_ads")
    return errors.join(counts, "sponsor", "left").select(
        "sponsor", "bucket", "n", F.coalesce("train_ads", F.lit(0)).alias("train_ads"), "mean_y", "mean_prediction", "mean_residual", "rmse"
    )


def vocabulary_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the validation texts the training vocabulary covers, per vocabulary size.

    A vocabulary of ``k`` terms holds the first ``k`` of one order, so one pass over the validation terms
    with their places answers for all sizes.
    """
    with closing(ex.Experiment(modelling_table(spark, data_dir, (TRAIN, VAL)))) as exp:
        text = ex.BASELINE.text
        kept = kept_terms(exp.train_stats(text), exp.n_train, max(VOCABULARY_SIZES))
        places = positions(kept, [F.desc("tf"), F.asc("term")], "place").select("term", "place").persist()
        val = exp.docs(text).filter(F.col("split") == VAL)
        counts = term_counts(val, "row_no", "terms").join(places, "term", "left").persist()
        terms = counts.groupBy("term").agg(F.first("place").alias("place"), F.sum("count").alias("uses"))
        firsts = counts.groupBy("row_no").agg(F.min("place").alias("place"))
        covered = [(F.count_if(F.col("place") <= k), F.sum(F.when(F.col("place") <= k, F.col("uses")).otherwise(0))) for k in VOCABULARY_SIZES]
        total = terms.agg(F.count("term"), F.sum("uses"), *[c for pair in covered for c in pair]).first()
        with_terms = firsts.agg(*[F.count_if(F.col("place") <= k) for k in VOCABULARY_SIZES]).first()
        size, n_val = places.count(), exp.n_val
        places.unpersist()
        counts.unpersist()
    rows = [
        (k, min(k, size), total[0], total[2 + 2 * i] / total[0] if total[0] else None, total[3 + 2 * i] / total[1] if total[0] else None, n_val - with_terms[i])
        for i, k in enumerate(VOCABULARY_SIZES)
    ]
    return spark.createDataFrame(rows, "max_features bigint, n_terms bigint, val_terms bigint, term_share double, use_share double, bare_ads bigint")


def store_text_model(spark: SparkSession, table: DataFrame, path: str, cfg: ex.RunConfig = ex.BASELINE) -> None:
    """Fit the text model on the training rows of ``table`` and store it at ``path`` with its vocabulary."""
    with closing(ex.Experiment(table)) as exp:
        tfidf = exp.fit_tfidf(cfg)
        feats = tfidf.transform(exp.docs(cfg.text), "terms", "features").filter(F.col("split") == TRAIN)
        fitted = fit_ridge_cg(feats, tfidf.width, "features", "label", cfg.alpha, EXACT)
    model = fitted.model.setFeaturesCol("features").setPredictionCol("prediction")
    PipelineModel([*tfidf.transformer("terms", "features").stages, model]).write().save(f"{path}/model")
    tfidf.vocabulary_frame(spark).write.parquet(f"{path}/vocabulary")


def predict_ads(spark: SparkSession, ads: DataFrame, model_path: str, keys: list[str], ngram_max: int = 2) -> DataFrame:
    """Predicted reach of ad records by a stored text model: ``keys``, ``id``, ``known_terms`` and predictions.

    ``keys`` tell the records apart. Records are scored one by one, whatever other fields they lack.
    """
    docs = ads.select(*keys, "id", word_ngrams(clean_text(first_body("ad_creative_bodies")), ngram_max).alias("terms"))
    vocabulary = spark.read.parquet(f"{model_path}/vocabulary").select("term")
    known = docs.select(*keys, F.explode(F.array_distinct("terms")).alias("term")).join(vocabulary, "term")
    known = known.groupBy(*keys).agg(F.count("term").alias("known_terms"))
    scored = PipelineModel.load(f"{model_path}/model").transform(docs).select(*keys, "id", "prediction")
    return scored.join(known, keys, "left").select(
        *keys, "id", F.coalesce("known_terms", F.lit(0)).alias("known_terms"), "prediction", F.expm1("prediction").alias("predicted_impressions")
    )


def predict_new_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted reach of the ads in the response pages, by the baseline fitted once on the export and stored."""
    path, out = work_path(spark, "text_model"), work_path(spark, "new_ad_predictions")
    store_text_model(spark, modelling_table(spark, data_dir, (TRAIN, VAL)), path)
    pages = flatten_api_pages(read_table(spark, data_dir, "api_pages"))
    predict_ads(spark, pages, path, ["page_seq", "pos"]).write.parquet(out)
    return spark.read.parquet(out)
