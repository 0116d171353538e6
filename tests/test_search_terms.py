from adreach.operators.ingest import match_search_terms, parse_search_terms


def test_terms_with_signs_at_their_ends(spark):
    terms = spark.createDataFrame([(1, "C++"), (2, "$15 wage"), (3, "wage"), (4, "++")], "pos int, term string")
    texts = ["We use c++ here", "c++11 only", "a $15 Wage now", "a$15 wage", "$15 wages", "xc++", None, "C++, c and $15 wage"]
    ads = spark.createDataFrame(list(enumerate(texts)), "row_no long, text string")
    got = {r["row_no"]: (r["first_pos"], r["n_terms"]) for r in match_search_terms(ads, terms).collect()}
    assert got == {0: (1, 1), 2: (2, 2), 3: (3, 1), 7: (1, 3)}


def test_texts_are_never_gathered_on_the_driver(spark, scratch):
    spark.range(2000).selectExpr("id AS row_no", "repeat('early vote ', 200) AS text").write.parquet(scratch)
    lines = spark.createDataFrame([(i, f"vote {i}") for i in range(300)] + [(300, "vote"), (301, "vote!")], "line_no long, line string")
    found = match_search_terms(spark.read.parquet(scratch), parse_search_terms(lines))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "words" in line]
    assert joins and all("BuildLeft" not in line for line in joins)
    assert {(r["first_pos"], r["n_terms"]) for r in found.collect()} == {(300, 1)}
