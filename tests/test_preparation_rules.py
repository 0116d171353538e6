import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adreach.functions.parsing import extract_state, range_bounds
from adreach.functions.text import clean_text

RANGES = [
    (None, (None, None)),
    ("   ", (None, None)),
    ('{"lower_bound": "1000", "upper_bound": "4999"}', (1000.0, 4999.0)),
    ("{'lower_bound': '1,000', 'upper_bound': None}", (1000.0, None)),
    ('{"lower_bound": 0, "upper_bound": 999}', (None, 999.0)),
    ("{'lower_bound': '0', 'upper_bound': '99'}", (0.0, 99.0)),
    ("{'min': 5, 'max': 10}", (5.0, 10.0)),
    ("{'other': 1}", (None, None)),
    ("1,000 - 4,999", (1000.0, 4999.0)),
    ("100K-200K", (100.0, 200.0)),
    ("500", (500.0, 500.0)),
    ("9 - 3", (9.0, 3.0)),
    ("none given", (None, None)),
    ("{'lower_bound': '1000", (1000.0, 1000.0)),
]


def test_range_bounds_shapes(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(RANGES)], "i int, t string")
    got = {r["i"]: (r["b"]["lower"], r["b"]["upper"]) for r in df.select("i", range_bounds("t").alias("b")).collect()}
    for i, (text, expected) in enumerate(RANGES):
        assert got[i] == expected, text


def test_clean_text_rules(spark):
    rows = [
        (None, ""),
        ("Visit HTTPS://x.org/a?b=1 NOW\n\tplease ", "visit https://x.org/a?b=1 now please".replace("https://x.org/a?b=1", "").replace("  ", " ")),
        ("awww.cute", "a"),
        ("say http", "say http"),
        ("nan", "nan"),
        ("<b>ÉLAN</b>  ✓", "<b>élan</b> ✓"),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, (text, expected) in enumerate(rows):
        assert got[i] == expected, text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aW. \t\nhtpw:/é x")), max_size=30), min_size=1, max_size=8))
def test_clean_text_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select("c", clean_text("c").alias("cc"))
    for r in twice.collect():
        assert r["c"] == r["cc"]


def test_extract_state_rules(spark):
    rows = [
        (None, "unknown"),
        ("  ", "unknown"),
        ("[{'region': ' Texas ', 'percentage': 0.5}]", "Texas"),
        ('[{"name": "Ohio"}]', "Ohio"),
        ("[{'region': '', 'state': 'Utah'}]", "Utah"),
        ("[]", "[]"),
        ("  Nevada  ", "Nevada"),
        ("[{'percentage': 1}]", "[{'percentage': 1}]"),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", extract_state("t").alias("s")).collect()}
    for i, (text, expected) in enumerate(rows):
        assert got[i] == expected, text
