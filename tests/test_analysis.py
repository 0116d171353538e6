import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from adreach.features.context import date_features, one_hot
from adreach.operators.scoring import score_groups
from adreach.plans import analysis, experiments, modelling
from adreach.plans.preparation import modelling_table

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def ranks(values):
    """Average ranks by counting."""
    return [sum(x < v for x in values) + (sum(x == v for x in values) + 1) / 2 for v in values]


def correlation(a, b):
    a, b = (np.array(ranks(x)) - (len(x) + 1) / 2 for x in (a, b))
    return a @ b / math.sqrt((a @ a) * (b @ b)) if (a @ a) * (b @ b) else None


def grams(text, n_max=2):
    tokens = TOKEN.findall(text or "")
    return [" ".join(tokens[i : i + n]) for n in range(1, n_max + 1) for i in range(len(tokens) - n + 1)]


class PlainModel:
    """TF-IDF and ridge solved directly, from the rows of the modelling table."""

    def __init__(self, train, size=5000):
        docs = [grams(r["text"]) for r in train]
        self.df, uses = Counter(t for d in docs for t in set(d)), Counter(t for d in docs for t in d)
        fit = [t for t in self.df if 2 <= self.df[t] <= 0.95 * len(docs)]
        self.ordered = sorted(fit, key=lambda t: (-uses[t], t.encode()))
        self.place = {t: i for i, t in enumerate(sorted(self.ordered[:size]))}
        self.idf = {t: math.log((1 + len(docs)) / (1 + self.df[t])) + 1 for t in self.place}
        x, y = np.array([self.weights(d) for d in docs]), np.array([r["log_impressions_mid"] for r in train])
        centred = x - x.mean(axis=0)
        self.w = centred.T @ np.linalg.solve(centred @ centred.T + np.eye(len(y)), y - y.mean())
        self.b = y.mean() - x.mean(axis=0) @ self.w

    def weights(self, terms):
        out = np.zeros(len(self.place))
        for t, n in Counter(terms).items():
            if t in self.place:
                out[self.place[t]] = n * self.idf[t]
        return out / (np.linalg.norm(out) or 1)

    def predict(self, text):
        return self.weights(grams(text)) @ self.w + self.b


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, small):
    out = defaultdict(list)
    for r in modelling_table(spark, small).collect():
        out[r["split"]].append(r.asDict())
    return out


@pytest.fixture(scope="module")
def plain(rows):
    return PlainModel(rows["train"])


def test_term_effects_match_a_direct_solution(spark, small, rows, plain):
    got = {r["term"]: r for r in analysis.term_effects_job(spark, small).collect()}
    assert got.keys() == plain.place.keys()
    sponsors = defaultdict(set)
    for r in rows["train"]:
        for t in set(grams(r["text"])):
            sponsors[t] |= {r["sponsor"]} - {None}
    for t, r in got.items():
        assert (r["df"], r["n_sponsors"]) == (plain.df[t], len(sponsors[t]))
        assert r["reach_factor"] == pytest.approx(math.exp(plain.w[plain.place[t]]), rel=1e-5)


def test_stored_model_predicts_every_page_ad(spark, small, plain):
    got = analysis.predict_new_ads_job(spark, small).collect()
    pages = spark.read.parquet(f"{small}/api_pages.parquet").filter("error IS NULL").select("page_seq", "data").collect()
    ads = {(p["page_seq"], i): ad for p in pages for i, ad in enumerate(p["data"] or [])}
    assert {(r["page_seq"], r["pos"]) for r in got} == ads.keys() and len(got) == len(ads)
    for r in got:
        ad = ads[r["page_seq"], r["pos"]]
        text = next((b for b in ad["ad_creative_bodies"] or [] if b), "").lower()
        text = regex.sub(r"(http|www\.)\S+", " ", text)
        assert r["id"] == ad["id"] and r["known_terms"] == len(set(grams(text)) & plain.place.keys())
        assert r["prediction"] == pytest.approx(plain.predict(text), abs=1e-5)
        assert r["predicted_impressions"] == pytest.approx(math.expm1(r["prediction"]))


def test_leakage_and_residuals_follow_from_the_predictions(spark, small, rows, plain):
    known = {r["text"] for r in rows["train"]}
    parts = {"all": rows["val"], "seen": [r for r in rows["val"] if r["text"] in known], "unseen": [r for r in rows["val"] if r["text"] not in known]}
    for r in analysis.split_leakage_job(spark, small).collect():
        mine = parts.pop(r["part"])
        y, p = [x["log_impressions_mid"] for x in mine], [plain.predict(x["text"]) for x in mine]
        assert r["n"] == len(mine)
        assert r["rmse"] == (pytest.approx(math.sqrt(np.mean((np.array(y) - p) ** 2)), abs=1e-4) if mine else None)
        assert r["spearman"] == (pytest.approx(correlation(y, np.round(p, 6).tolist()), abs=0.02) if len(mine) > 1 else None)
    assert not parts
    train_ads = Counter(r["sponsor"] for r in rows["train"])
    groups = defaultdict(list)
    for r in rows["val"]:
        n = len(r["text"].split())
        groups[r["sponsor"], "ADLEN_SHORT" if n < 20 else "ADLEN_MEDIUM" if n < 80 else "ADLEN_LONG"].append(r["log_impressions_mid"] - plain.predict(r["text"]))
    got = analysis.residuals_by_sponsor_job(spark, small).collect()
    assert len(got) == len(groups)
    for r in got:
        errors = groups[r["sponsor"], r["bucket"]]
        assert (r["n"], r["train_ads"]) == (len(errors), train_ads[r["sponsor"]] if r["sponsor"] is not None else 0)
        assert r["mean_residual"] == pytest.approx(np.mean(errors), abs=1e-3) and r["rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))), abs=1e-3)


def test_vocabulary_overlap_matches_sets_of_terms(spark, small, rows, plain):
    val = [grams(r["text"]) for r in rows["val"]]
    uses = Counter(t for d in val for t in d)
    for r in analysis.vocabulary_overlap_job(spark, small).collect():
        known = set(plain.ordered[: r["max_features"]])
        assert (r["n_terms"], r["val_terms"]) == (len(known), len(uses))
        assert r["term_share"] == pytest.approx(len(known & uses.keys()) / len(uses))
        assert r["use_share"] == pytest.approx(sum(n for t, n in uses.items() if t in known) / sum(uses.values()))
        assert r["bare_ads"] == sum(not known & set(d) for d in val)


def test_scores_within_groups(spark):
    rng = np.random.default_rng(1)
    data = [(g, float(rng.integers(0, 6)), float(rng.integers(0, 9))) for g in ("a", "b", None) for _ in range(40)]
    data += [("one", 1.0, 2.0), ("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("a", None, 1.0)]
    got = {r["g"]: r for r in score_groups(spark.createDataFrame(data, "g string, y double, p double"), "g", "y", "p", buckets=3).collect()}
    for g in ("a", "b", "one", "flat"):
        y, p = zip(*[(y, p) for h, y, p in data if h == g and y is not None])
        assert got[g]["n"] == len(y) and got[g]["spearman"] == (None if g in ("one", "flat") else pytest.approx(correlation(y, p)))
        assert got[g]["rmse"] == pytest.approx(math.sqrt(np.mean((np.array(y) - p) ** 2)))


def test_context_columns(spark):
    rows = [("a", datetime(2022, 11, 8, 23)), ("b", datetime(2022, 11, 9)), (None, None), ("new", datetime(2022, 11, 1))]
    df = spark.createDataFrame(rows, "sponsor string, at timestamp")
    placed, size = one_hot(df, df.filter("sponsor <> 'new'"), "sponsor", "v")
    assert size == 2 and {r["sponsor"]: r["v"].toArray().tolist() for r in placed.collect()} == {"a": [1, 0], "b": [0, 1], None: [0, 0], "new": [0, 0]}
    assert one_hot(df, df.filter("false"), "sponsor", "v")[1] == 0
    days = df.select("sponsor", *[c.alias(n) for n, c in date_features("at").items()]).collect()
    found = {r[0]: list(r)[1:] for r in days}
    assert found["a"] == [0, 1, 0, 0, 0, 0, 0, 0] and found["b"] == [0, 0, 1, 0, 0, 0, 0, 727 / 365] and found[None] == [0] * 8


def test_context_runs_match_a_direct_solution(spark, small, rows, plain):
    got = {r["run"]: r for r in analysis.add_context_features_job(spark, small).collect()}
    sponsors = sorted({r["sponsor"] for r in rows["train"]} - {None})
    assert got["TS"]["n_features"] == got["T"]["n_features"] + len(sponsors) and got["SGD"]["n_features"] < got["TSGD"]["n_features"]

    def x(part):
        return np.array([np.append(plain.weights(grams(r["text"])), [r["sponsor"] == s for s in sponsors]) for r in part])

    y = np.array([r["log_impressions_mid"] for r in rows["train"]])
    train = x(rows["train"])
    centred = train - train.mean(axis=0)
    w = centred.T @ np.linalg.solve(centred @ centred.T + np.eye(len(y)), y - y.mean())
    predicted = (x(rows["val"]) - train.mean(axis=0)) @ w + y.mean()
    assert got["TS"]["rmse"] == pytest.approx(math.sqrt(np.mean((np.array([r["log_impressions_mid"] for r in rows["val"]]) - predicted) ** 2)), abs=1e-4)


def test_log_baseline_takes_settings_and_text_treatment(spark, small):
    one = modelling.baseline_from_log_job(spark, small, max_features=300, ngram_max=1, alpha=2.0).first()
    assert (one["tfidf_max_features"], one["ngram_max"], one["alpha"]) == (300, 1, 2.0) and one["n_train"] > one["n_val"] > 0
    blank = modelling.baseline_from_log_job(spark, small, rewrite=lambda text: F.lit("one word")).first()
    assert blank["spearman"] is None and blank["rmse"] != one["rmse"]
    with pytest.raises(ValueError):
        modelling.baseline_from_log_job(spark, small, min_year=1990, max_year=1991)


def test_log_table_has_one_row_per_ad_whatever_the_order(spark, small):
    log = spark.read.parquet(f"{small}/ad_log.parquet")
    table = modelling.prepared_from_log(spark, log)
    again = modelling.prepared_from_log(spark, log.union(log.limit(50)).orderBy(F.rand(1)))
    assert table.count() == table.select("row_no").distinct().count()
    assert sorted(map(str, table.collect())) == sorted(map(str, again.collect()))


def test_final_evaluation_scores_only_the_chosen_run_on_test_ads(spark, small, rows, plain, monkeypatch):
    sweep = [r for r in experiments.SWEEP_RUNS if r.name in ("00", "C1")]
    for name, runs in (("SWEEP_RUNS", sweep), ("TEXT_VARIANT_RUNS", ()), ("MODEL_RUNS", ()), ("ABLATION_RUNS", experiments.ABLATION_RUNS[-1:])):
        monkeypatch.setattr(experiments, name, runs)
    got = {r["role"]: r for r in modelling.final_evaluation_job(spark, small).collect()}
    assert [got[r]["run"] for r in ("floor", "baseline")] == ["B2", "00"] and got["best"]["val_spearman"] >= got["baseline"]["val_spearman"] - 0.0001
    means, overall = defaultdict(list), np.mean([r["log_impressions_mid"] for r in rows["train"]])
    for r in rows["train"]:
        means[r["sponsor"]].append(r["log_impressions_mid"])
    for split in ("val", "test"):
        y = np.array([r["log_impressions_mid"] for r in rows[split]])
        floor = [np.mean(means[r["sponsor"]]) if r["sponsor"] is not None and r["sponsor"] in means else overall for r in rows[split]]
        assert got["floor"][f"{split}_rmse"] == pytest.approx(math.sqrt(np.mean((y - floor) ** 2)))
        base = [plain.predict(r["text"]) for r in rows[split]]
        assert got["baseline"][f"{split}_rmse"] == pytest.approx(math.sqrt(np.mean((y - base) ** 2)), abs=1e-4)
        assert got["best"][f"n_{split}"] == len(y)


def test_first_listed_of_tied_runs_is_best():
    found = {"a": {"spearman": None}, "b": {"spearman": 0.49995}, "c": {"spearman": 0.5}}
    assert modelling.best_run(found) == "b" and modelling.best_run({"a": {"spearman": None}}) == "a"
