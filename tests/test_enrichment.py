import math

import pytest

from adreach.operators.enrich import advertiser_match_rate, enrich_ads, resolve_report_columns, top_spend_per_advertiser

# Made-up report rows; the first three name one advertiser.
REPORT = [(0, " Acme PAC ", "1,000", "50"), (1, "acme pac", "2,000", "3"), (2, "ACME PAC", "2,000", "4"), (3, "Beta", "0", "7"), (4, "ACME pac", "2000", "4")]


@pytest.fixture(scope="module")
def report(spark):
    return spark.createDataFrame(REPORT, "report_row long, page_name string, amount_spent_usd string, ads_in_library string")


def test_highest_spend_then_most_ads_then_first_row_stands_for_an_advertiser(report):
    assert sorted(map(tuple, top_spend_per_advertiser(report).collect())) == [("acme pac", 2, 2000.0, 4.0), ("beta", 3, 0.0, 7.0)]


def test_ads_get_their_advertisers_totals(spark, report):
    ads = spark.createDataFrame([(1, " Acme pac"), (2, "BETA"), (3, None), (4, "unlisted")], "row_no long, sponsor string")
    enriched = enrich_ads(ads, report)
    got = {r["row_no"]: (r["sponsor"], r["adv_total_spend_usd"], r["adv_total_ads"], r["adv_log_spend"], r["adv_log_ads"]) for r in enriched.collect()}
    assert got == {
        1: (" Acme pac", 2000.0, 4.0, pytest.approx(math.log(2001)), pytest.approx(math.log(5))),
        2: ("BETA", 0.0, 7.0, 0.0, pytest.approx(math.log(8))),
        3: (None, 0.0, 0.0, 0.0, 0.0),
        4: ("unlisted", 0.0, 0.0, 0.0, 0.0),
    }
    assert tuple(advertiser_match_rate(enriched).first()) == (1, 4, 25.0)
    assert tuple(advertiser_match_rate(enriched.limit(0)).first()) == (0, 0, None)


def test_report_columns_are_found_by_their_phrase():
    headers = ["Page ID", " Page name ", "Disclaimer", "Amount spent (USD)", "Number of ads in Library"]
    assert resolve_report_columns(headers) == {"name": " Page name ", "spend": "Amount spent (USD)", "ads": "Number of ads in Library"}
    assert resolve_report_columns(["page_name"]) == {"name": "page_name", "spend": None, "ads": None}
    with pytest.raises(ValueError, match="no page-name column"):
        resolve_report_columns(["Amount spent (USD)"])
