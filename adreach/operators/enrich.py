"""Advertiser totals joined onto ads by normalised sponsor name.

The report is reduced to one row per name *before* the join (keep the highest
spend, do not sum), so the join is many-to-one and every ad row stays exactly
once. The reduced dimension grows with the number of advertisers, not ads;
adaptive execution broadcasts it when it is small and splits skewed ad
partitions (a hot sponsor) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.functions.parsing import parse_amount
from adreach.functions.text import normalise_name
from adreach.operators.ingest import keep_first, valid_id

NAME_PATTERN, SPEND_PATTERN, ADS_PATTERN = "page name", "amount spent", "number of ads"
STORED_NAMES = {"name": "page_name", "spend": "amount_spent_usd", "ads": "ads_in_library"}
ADV_COLUMNS = ("adv_total_spend_usd", "adv_total_ads", "adv_log_spend", "adv_log_ads")


def resolve_report_columns(columns: list[str]) -> dict[str, str | None]:
    """Report columns by the first header containing the role's phrase (trimmed, lower case),
    else by the stored names; raises ``ValueError`` without a page-name column."""
    def find(pattern: str, stored: str) -> str | None:
        for c in columns:
            if pattern in c.strip().lower():
                return c
        return stored if stored in columns else None

    found = {
        "name": find(NAME_PATTERN, STORED_NAMES["name"]),
        "spend": find(SPEND_PATTERN, STORED_NAMES["spend"]),
        "ads": find(ADS_PATTERN, STORED_NAMES["ads"]),
    }
    if found["name"] is None:
        raise ValueError(f"advertiser report has no page-name column among {columns}")
    return found


def report_roles(report: DataFrame, row_col: str = "report_row") -> DataFrame:
    """``report_row, page_name, amount_spent_usd, ads_in_library`` as text; an absent measure is ``0``."""
    found = resolve_report_columns(report.columns)

    def pick(role: str):
        return F.col(f"`{found[role]}`").cast("string") if found[role] else F.lit("0")

    return report.select(
        F.col(row_col), pick("name").alias("page_name"), pick("spend").alias("amount_spent_usd"), pick("ads").alias("ads_in_library")
    )


def report_keys(report: DataFrame) -> DataFrame:
    """``report_row, name_key, spend, ads`` with names normalised and amounts parsed."""
    roles = report_roles(report)
    return roles.select(
        "report_row",
        normalise_name("page_name").alias("name_key"),
        parse_amount("amount_spent_usd").alias("spend"),
        parse_amount("ads_in_library").alias("ads"),
    )


def top_spend_per_advertiser(report: DataFrame) -> DataFrame:
    """One row per ``name_key``: highest spend, then most ads, then lowest ``report_row``."""
    keyed = report_keys(report).select("*", (-F.col("spend")).alias("_neg_spend"), (-F.col("ads")).alias("_neg_ads"))
    best = keep_first(keyed, "name_key", ["_neg_spend", "_neg_ads", "report_row"], ["spend", "ads"])
    return best.select("name_key", "report_row", "spend", "ads")


def sponsor_column(columns: list[str]) -> str:
    """The first column, in table order, named ``sponsor`` or ``page_name``."""
    for c in columns:
        if c in ("sponsor", "page_name"):
            return c
    raise ValueError(f"no sponsor column (sponsor or page_name) among {columns}")


def join_advertisers(ads: DataFrame, advertisers: DataFrame, spend_col: str, ads_col: str) -> DataFrame:
    """``ads`` with the advertiser's spend and ad count under the given names, 0 for misses.

    ``advertisers`` holds one row per name key, so the join is many-to-one. It is left
    to Spark's size estimate: broadcast below the threshold, otherwise a sort-merge
    join whose skewed partitions (a sponsor holding a large share of the ads)
    adaptive execution splits.
    """
    name = sponsor_column(ads.columns)
    dim = advertisers.select(F.col("name_key").alias("_key"), F.col("spend").alias("_spend"), F.col("ads").alias("_ads"))
    joined = ads.withColumn("_key", normalise_name(F.col(f"`{name}`"))).join(dim, "_key", "left")
    return joined.withColumn(spend_col, F.coalesce("_spend", F.lit(0.0))).withColumn(ads_col, F.coalesce("_ads", F.lit(0.0))).drop(
        "_key", "_spend", "_ads"
    )


def enrich_ads(prepared: DataFrame, report: DataFrame) -> DataFrame:
    """Prepared ads with ``adv_total_spend_usd``, ``adv_total_ads`` and their ``ln(1 + x)``."""
    sponsor_column(prepared.columns)
    joined = join_advertisers(prepared, top_spend_per_advertiser(report), "adv_total_spend_usd", "adv_total_ads")
    return joined.withColumn("adv_log_spend", F.log1p("adv_total_spend_usd")).withColumn("adv_log_ads", F.log1p("adv_total_ads"))


def advertiser_match_rate(enriched: DataFrame) -> DataFrame:
    """One row: ads whose advertiser has positive spend, all ads, and the percentage."""
    counts = enriched.agg(
        F.count_if(F.col("adv_total_spend_usd") > 0).cast("long").alias("matched"), F.count(F.lit(1)).alias("total")
    )
    return counts.withColumn("pct", F.try_divide(100.0 * F.col("matched"), F.col("total")))


def collection_coverage(log: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct stored ads per advertiser beside the ads and spend its report row states, from either side.

    Advertisers are matched by normalised name. ``coverage`` is stored over reported ads, null where
    the report has none; an ad stored under two names counts for both.
    """
    stored = log.groupBy(normalise_name("page_name").alias("name_key")).agg(F.countDistinct(F.when(valid_id(), F.col("id"))).alias("log_ads"))
    reported = top_spend_per_advertiser(report).select("name_key", F.col("ads").alias("report_ads"), F.col("spend").alias("report_spend"))
    both = stored.join(reported, "name_key", "full").withColumn("log_ads", F.coalesce("log_ads", F.lit(0)))
    return both.select("name_key", "log_ads", "report_ads", "report_spend", F.try_divide("log_ads", "report_ads").alias("coverage"))
