"""Text-regression experiments: TF-IDF features, regressors and scored run records.

An :class:`Experiment` holds the training and validation rows of the prepared
table. Work shared between runs is computed once and kept in memory:

* term arrays per text treatment (rewrite + analyzer + n-gram order);
* per-term document and total counts of the training rows, from which every
  vocabulary size and document-frequency setting is a cheap re-ranking;
* feature vectors of a fitted vocabulary, shared by the models that use them.

Everything is fitted on training rows only and applied to validation rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.features.context import date_features, one_hot
from adreach.features.svd import SvdModel, fit_svd
from adreach.features.terms import char_ngrams, word_ngrams
from adreach.features.tfidf import TfidfModel, terms_stats, tfidf_of_stats
from adreach.functions.text import TEXT_STAT_NAMES, length_bucket, remove_stopwords, sponsor_prefix, text_stats
from adreach.models.linear import fit_elastic_net, fit_lasso
from adreach.models.ridge import fit_ridge_cg
from adreach.models.trees import fit_calibrated_trees
from adreach.operators.ordering import spread
from adreach.operators.prepare import TRAIN, VAL, select_split
from adreach.operators.scoring import score
from adreach.operators.sponsors import flag_top_sponsors, sponsor_ad_counts, top_sponsors

Y = "log_impressions_mid"

# Text rewrites by name. A run may also take any function from the text column to a new one.
REWRITES: dict[str, Callable[[], Column]] = {
    "stopwords": lambda: remove_stopwords(F.col("text")),
    "sponsor_prefix": lambda: sponsor_prefix(F.col("text"), F.col("sponsor")),
    "length_bucket": lambda: length_bucket(F.col("text")),
}


Rewrite = str | Callable[[Column], Column] | None


@dataclass(frozen=True)
class TextSettings:
    """How terms are drawn from text: optional rewrite, word or character n-grams."""

    rewrite: Rewrite = None
    analyzer: str = "word"
    ngram_max: int = 2


@dataclass(frozen=True)
class RunConfig:
    """One experiment run; defaults are the frozen baseline (word 1-2-grams, 5000 terms,
    ``min_df`` 2, ``max_df`` 0.95, ridge with alpha 1)."""

    name: str
    max_features: int | None = 5000
    ngram_max: int = 2
    alpha: float = 1.0
    min_df: int = 2
    max_df: float = 0.95
    analyzer: str = "word"
    rewrite: Rewrite = None
    model: str = "tfidf_ridge"
    blocks: tuple[str, ...] = ("tfidf",)
    description: str = ""
    axis: str = ""

    @property
    def text(self) -> TextSettings:
        return TextSettings(self.rewrite, self.analyzer, self.ngram_max)


BASELINE = RunConfig("baseline", description="frozen baseline: word 1-2-gram TF-IDF (5000 terms) and ridge")


def _joined(df: DataFrame, inputs: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(df)


@dataclass
class Experiment:
    """Training and validation rows of a prepared table, with shared cached work."""

    table: DataFrame
    y_col: str = Y
    _rows: DataFrame | None = None
    _docs: dict = field(default_factory=dict)
    _stats: dict = field(default_factory=dict)
    _cached: list = field(default_factory=list)
    n_train: int = 0
    n_val: int = 0
    _svd_width: int = 0

    def __post_init__(self) -> None:
        rows = select_split(self.table).select("row_no", "split", "text", "sponsor", "state", "delivery_start", F.col(self.y_col).alias("label"))
        self._rows = self._keep(spread(rows))
        sizes = self._rows.agg(F.count_if(F.col("split") == TRAIN).alias("t"), F.count_if(F.col("split") == VAL).alias("v")).first()
        self.n_train, self.n_val = int(sizes["t"]), int(sizes["v"])

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def close(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    @property
    def rows(self) -> DataFrame:
        return self._rows

    def docs(self, ts: TextSettings) -> DataFrame:
        """Rows with ``text_used`` (after the rewrite) and their ``terms`` array."""
        if ts not in self._docs:
            text = F.col("text")
            if ts.rewrite:
                text = ts.rewrite(text) if callable(ts.rewrite) else REWRITES[ts.rewrite]()
            base = self._rows.withColumn("text_used", text)
            terms = char_ngrams("text_used") if ts.analyzer == "char" else word_ngrams("text_used", ts.ngram_max)
            self._docs[ts] = self._keep(base.withColumn("terms", terms))
        return self._docs[ts]

    def train_stats(self, ts: TextSettings) -> DataFrame:
        """Document and total counts of each term of the training rows."""
        if ts not in self._stats:
            train = self.docs(ts).filter(F.col("split") == TRAIN)
            self._stats[ts] = self._keep(terms_stats(train, "terms"))
        return self._stats[ts]

    def fit_tfidf(self, cfg: RunConfig) -> TfidfModel:
        return tfidf_of_stats(self.train_stats(cfg.text), self.n_train, cfg.max_features, cfg.min_df, cfg.max_df)

    def tfidf_features(self, cfg: RunConfig, model: TfidfModel | None = None) -> tuple[DataFrame, TfidfModel]:
        model = model or self.fit_tfidf(cfg)
        return model.transform(self.docs(cfg.text), "terms", "tfidf"), model

    def assembled(self, cfg: RunConfig, tfidf: TfidfModel | None = None) -> tuple[DataFrame, int]:
        """Feature vectors of the run's blocks and their width."""
        df, inputs, width = self._blocks(cfg, tfidf)
        return _joined(df, inputs), width

    def split_features(self, cfg: RunConfig, tfidf: TfidfModel | None = None) -> tuple[DataFrame, DataFrame, int]:
        """The training and the validation rows of :meth:`assembled`, and the width.

        Rows are chosen before their vectors are made: Spark moves no filter below a ``VectorAssembler``.
        """
        df, inputs, width = self._blocks(cfg, tfidf)
        train, val = (_joined(df.filter(F.col("split") == split), inputs) for split in (TRAIN, VAL))
        return train, val, width

    def _blocks(self, cfg: RunConfig, tfidf: TfidfModel | None) -> tuple[DataFrame, list[str], int]:
        """Rows with the columns of the run's blocks, these columns' names and their width in all.

        Blocks are ``tfidf``, ``stats``, ``flag``, ``date``, and ``sponsor`` and ``state`` with one 0/1
        column for each value that training rows have.
        """
        df = self.docs(cfg.text)
        inputs, width = [], 0
        if "tfidf" in cfg.blocks:
            df, tfidf = self.tfidf_features(cfg, tfidf)
            inputs.append("tfidf")
            width += tfidf.width
        if "stats" in cfg.blocks:
            stats = text_stats("text_used")
            df = df.select("*", *[stats[n].alias(n) for n in TEXT_STAT_NAMES])
            inputs += list(TEXT_STAT_NAMES)
            width += len(TEXT_STAT_NAMES)
        if "flag" in cfg.blocks:
            top = top_sponsors(sponsor_ad_counts(self._rows.filter(F.col("split") == TRAIN)), 100)
            df = flag_top_sponsors(df, top)
            inputs.append("is_top")
            width += 1
        for column in ("sponsor", "state"):
            if column in cfg.blocks:
                df, size = one_hot(df, self._rows.filter(F.col("split") == TRAIN), column, f"_{column}")
                inputs += [f"_{column}"] if size else []
                width += size
        if "date" in cfg.blocks:
            dates = date_features("delivery_start")
            df = df.select("*", *[c.alias(name) for name, c in dates.items()])
            inputs += list(dates)
            width += len(dates)
        return df, inputs, width

    def evaluate(self, predictions: DataFrame) -> dict:
        row = score(predictions, "label", "prediction").first()
        return {"spearman": row["spearman"], "rmse": row["rmse"], "n_train": self.n_train, "n_val": self.n_val}

    def record(self, cfg: RunConfig, metrics: dict, started: float, model: str | None = None) -> dict:
        return {
            **metrics,
            "runtime_seconds": time.perf_counter() - started,
            "model": model or cfg.model,
            "tfidf_max_features": cfg.max_features if "tfidf" in cfg.blocks else 0,
            "ngram_max": cfg.ngram_max,
            "alpha": cfg.alpha,
            "min_df": cfg.min_df,
            "max_df": cfg.max_df,
            "description": cfg.description,
            "axis": cfg.axis,
            "target": self.y_col,
        }

    # -- models -----------------------------------------------------------------

    def run(self, cfg: RunConfig) -> tuple[dict, DataFrame]:
        """Fit and score any run with fixed predictions; returns its record and its validation predictions."""
        if cfg.model == "svd_ridge":
            return self.run_svd_model(cfg, self.svd(cfg)[0], cfg.model)
        return self.run_linear(cfg)

    def run_all(self, configs: Iterable[RunConfig], parallel: int = 4) -> dict[str, dict]:
        """Records of several linear runs by name, ``parallel`` at a time; runs with equal settings are fitted once."""
        def settings(cfg: RunConfig) -> RunConfig:
            return replace(cfg, name="", description="", axis="")

        configs = list(configs)
        for text in {cfg.text for cfg in configs}:
            self.train_stats(text).count()
        different = list({settings(cfg): cfg for cfg in configs}.values())
        run = inheritable_thread_target(self.table.sparkSession)(lambda cfg: self.run_linear(cfg, fits=min(parallel, len(different)))[0])
        with ThreadPool(parallel) as pool:
            found = dict(zip(map(settings, different), pool.map(run, different, chunksize=1)))
        return {cfg.name: {**found[settings(cfg)], "description": cfg.description, "axis": cfg.axis} for cfg in configs}

    def ridge_predictions(self, cfg: RunConfig, tfidf: TfidfModel | None = None) -> DataFrame:
        train, val, width = self.split_features(cfg, tfidf)
        return fit_ridge_cg(train, width, "features", "label", cfg.alpha).predict(val)

    def run_linear(self, cfg: RunConfig, tfidf: TfidfModel | None = None, fits: int = 1) -> tuple[dict, DataFrame]:
        """Fit the run's linear model (ridge, lasso or elastic net), one of ``fits`` at the same time, and score it on validation rows."""
        started = time.perf_counter()
        train, val, width = self.split_features(cfg, tfidf)
        if cfg.model in ("lasso", "elasticnet"):
            train = train.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if cfg.model == "lasso":
                    fitted = fit_lasso(train, "features", "label", cfg.alpha)
                else:
                    fitted = fit_elastic_net(train, "features", "label", cfg.alpha, 0.5)
            finally:
                train.unpersist()
        else:
            fitted = fit_ridge_cg(train, width, "features", "label", cfg.alpha, fits=fits)
        preds = fitted.predict(val)
        return self.record(cfg, self.evaluate(preds), started), preds

    def svd(self, cfg: RunConfig, k: int = 200) -> tuple[DataFrame, SvdModel]:
        """Train and validation rows with ``svd`` scores from the training TF-IDF matrix."""
        feats, tfidf = self.tfidf_features(cfg)
        train = feats.filter(F.col("split") == TRAIN).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = fit_svd(train, "tfidf", tfidf.width, k)
        finally:
            train.unpersist()
        self._svd_width = model.k
        scored = model.project(feats.select("row_no", "split", "label", "tfidf"), "row_no", "tfidf", "svd")
        return scored, model

    def run_svd_model(self, cfg: RunConfig, scored: DataFrame, kind: str) -> tuple[dict, DataFrame]:
        started = time.perf_counter()
        train = scored.filter(F.col("split") == TRAIN).select("row_no", F.col("svd").alias("features"), "label").persist(StorageLevel.MEMORY_AND_DISK)
        val = scored.filter(F.col("split") == VAL).withColumnRenamed("svd", "features")
        try:
            if kind == "svd_ridge":
                preds = fit_ridge_cg(train, self._svd_width, "features", "label", cfg.alpha).predict(val)
            else:
                preds = fit_calibrated_trees(train).predict(val)
            metrics = self.evaluate(preds)
        finally:
            train.unpersist()
        return self.record(cfg, metrics, started, kind), preds


# Runs of the hyperparameter sweep (vocabulary size, n-gram order, penalty, document-frequency limits).
SWEEP_RUNS = (
    RunConfig("00", description="frozen baseline"),
    RunConfig("01", max_features=10000, axis="vocabulary"),
    RunConfig("02", ngram_max=1, axis="ngram"),
    RunConfig("03", alpha=10.0, axis="alpha"),
    RunConfig("04", alpha=0.1, axis="alpha"),
    RunConfig("C1", max_features=1000, axis="vocabulary"),
    RunConfig("C2", max_features=2500, axis="vocabulary"),
    RunConfig("C3", max_features=5000, axis="vocabulary"),
    RunConfig("C4", max_features=10000, axis="vocabulary"),
    RunConfig("C5", max_features=25000, axis="vocabulary"),
    RunConfig("C6", max_features=50000, axis="vocabulary"),
    RunConfig("C7", max_features=10000, ngram_max=3, axis="ngram"),
    RunConfig("H1", max_features=50000, min_df=1, axis="min_df"),
    RunConfig("H2", max_features=50000, min_df=5, axis="min_df"),
    RunConfig("H3", max_features=50000, alpha=100.0, axis="alpha"),
    RunConfig("H4", max_features=50000, alpha=0.01, axis="alpha"),
    RunConfig("H5", max_features=50000, max_df=0.8, axis="max_df"),
)

WIDE = RunConfig("wide", max_features=50000)

TEXT_VARIANT_RUNS = (
    replace(WIDE, name="P1", rewrite="stopwords", axis="text", description="stopwords removed"),
    replace(WIDE, name="P2", rewrite="sponsor_prefix", axis="text", description="sponsor prefix"),
    replace(WIDE, name="P3", rewrite="length_bucket", axis="text", description="length bucket"),
    replace(WIDE, name="P4", analyzer="char", axis="text", description="character 3-5-grams"),
)

MODEL_RUNS = (
    replace(WIDE, name="M1", model="lasso", alpha=0.001, axis="model"),
    replace(WIDE, name="M2", model="elasticnet", alpha=0.001, axis="model"),
    replace(WIDE, name="M3", model="svd_ridge", axis="model"),
)

CONTEXT_RUNS = (
    RunConfig("T", axis="context"),
    RunConfig("TS", blocks=("tfidf", "sponsor"), axis="context"),
    RunConfig("TG", blocks=("tfidf", "state"), axis="context"),
    RunConfig("TD", blocks=("tfidf", "date"), axis="context"),
    RunConfig("TSGD", blocks=("tfidf", "sponsor", "state", "date"), axis="context"),
    RunConfig("SGD", blocks=("sponsor", "state", "date"), axis="context"),
)

ABLATION_RUNS = (
    replace(WIDE, name="F1", blocks=("tfidf", "stats"), axis="features", description="TF-IDF and text statistics"),
    replace(WIDE, name="F2", blocks=("tfidf", "flag"), axis="features", description="TF-IDF and top-sponsor flag"),
    replace(WIDE, name="F3", blocks=("tfidf", "stats", "flag"), axis="features", description="all blocks"),
    replace(WIDE, name="F4", blocks=("stats", "flag"), axis="features", description="statistics and flag only"),
)
