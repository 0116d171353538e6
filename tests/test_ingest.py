from adreach.operators.ingest import distinct_ad_ids, exclude_seen_ads, keep_first, new_ads_per_term


def test_keep_first_takes_smallest_order_per_key(spark):
    df = spark.createDataFrame(
        [("1", 2, "late"), ("1", 1, "early"), ("2", 5, "only"), ("1", 1, "early")], "id string, t int, v string"
    )
    got = {r["id"]: (r["t"], r["v"]) for r in keep_first(df, "id", ["t"], ["v"]).collect()}
    assert got == {"1": (1, "early"), "2": (5, "only")}


def test_exclude_seen_drops_known_and_invalid_ids_and_keeps_repeats(spark):
    log = spark.createDataFrame([("1",), ("",), (None,)], "id string")
    ads = spark.createDataFrame([("1", 0), ("2", 1), ("2", 2), ("", 3), (None, 4), (" 1", 5)], "id string, pos int")
    assert sorted(distinct_ad_ids(log).collect()) == [("1",)]
    got = sorted((r["id"], r["pos"]) for r in exclude_seen_ads(ads, log).collect())
    assert got == [(" 1", 5), ("2", 1), ("2", 2)]


def test_new_ads_per_term_credits_first_term_and_keeps_zeros(spark):
    log = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), ("c", 2), (None, 0)], "id string, term_pos long")
    terms = spark.createDataFrame([(0, "x"), (1, "y"), (2, "z"), (3, "w")], "term_pos long, term string")
    got = {r["term_pos"]: r["new_ads"] for r in new_ads_per_term(log, terms).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 0}
