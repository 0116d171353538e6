"""Questions to the stored ad archive: search, latest known reach, delivery per region and day.

An ad may have many stored copies. Copies are reduced with partial aggregation before
anything is joined or spread, so an ad that was fetched very often costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.functions.parsing import date_prefix, plain_number
from adreach.operators.ingest import merge_copies, overlaps, term_hits, utc_date, valid_id

ANY_TYPE = "ALL"
BOUNDS = {
    "impressions_lower": "impressions.lower_bound", "impressions_upper": "impressions.upper_bound",
    "spend_lower": "spend.lower_bound", "spend_upper": "spend.upper_bound",
}
LATEST_COLUMNS = (*BOUNDS, "delivery_stop")

# Names of the regions that stored ads may give as "US-" and a postal code.
REGION_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "Washington, District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "PR": "Puerto Rico", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}


def ads_in_scope(scope: DataFrame, country: str, ad_type: str) -> DataFrame:
    """Distinct ids declared with ``ad_type`` (any type for ``ALL``) and ``country``, both in one declaration."""
    fits = F.array_contains("reached_countries", country)
    if ad_type != ANY_TYPE:
        fits = fits & (F.col("ad_type") == ad_type)
    return scope.filter(fits).select(F.col("ad_id").alias("id")).distinct()


def search_archive(
    log: DataFrame, scope: DataFrame, terms: DataFrame, country: str = "US", ad_type: str = "POLITICAL_AND_ISSUE_ADS",
    date_min: str = "2022-01-01", date_max: str = "2023-12-31",
) -> DataFrame:
    """Ads that hold a search term, ran within the dates and were declared for the country and type.

    ``terms`` has ``pos`` and ``term``. A stored copy fits if its own delivery overlaps the dates and
    one of its bodies holds a term. Returns ``id``, ``first_pos`` (smallest position of a term that
    fits) and ``n_terms`` (how many positions fit), one row per ad.
    """
    start, stop = date_prefix("ad_delivery_start_time"), date_prefix("ad_delivery_stop_time")
    running = log.filter(valid_id()).filter(overlaps(start, stop, date_min, date_max)).select("id", "ad_creative_bodies")
    # Stored declarations are packed so small that Spark would gather all their ids on the driver without the hint.
    declared = running.join(ads_in_scope(scope, country, ad_type).hint("merge"), "id", "left_semi")
    bodies = declared.select("id", F.explode("ad_creative_bodies").alias("body")).distinct()
    hits = term_hits(bodies, terms, "body", "id")
    return hits.groupBy("id").agg(F.min("pos").cast("long").alias("first_pos"), F.countDistinct("pos").cast("long").alias("n_terms"))


def whole_number(text: Column | str) -> Column:
    """A bound's text as a whole number; null when it isn't a number."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.try_cast("bigint"), F.round(plain_number(col)).try_cast("bigint"))


def ad_sightings(ads: DataFrame) -> DataFrame:
    """Each stored copy with a valid id as a sighting: when it was seen, and its reach, spend and stop date."""
    return ads.filter(valid_id()).select(
        "id", F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
        *[whole_number(source).alias(name) for name, source in BOUNDS.items()], F.col("ad_delivery_stop_time").alias("delivery_stop"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """One row per id: first and last time seen, and the values of the last time, nulls included.

    Copies seen at that same time fill each other's nulls, the largest value first. Merging merged rows
    with more sightings, or with the same ones again, gives what merging all of them once gives.
    """
    first = sightings.groupBy("id").agg(F.min("first_seen").alias("first_seen"))
    last = merge_copies(sightings, "id", ["last_seen"], list(LATEST_COLUMNS), latest=True)
    return first.join(last, "id").select("id", "first_seen", "last_seen", *LATEST_COLUMNS)


def latest_copies(log: DataFrame, columns: list[str]) -> DataFrame:
    """The newest copy of each ad: ``columns`` and the midpoints ``impressions`` and ``spend_usd``.

    Copies of the same time fill each other's nulls, the largest value first. A midpoint is the
    mean of both bounds, else the one that is there, else 0; spend in another currency is 0.
    """
    fields = [c for c in dict.fromkeys([*columns, "currency"]) if c != "fetched_at"]
    bounds = {name: plain_number(F.col(source)).alias(name) for name, source in BOUNDS.items()}
    copies = log.filter(valid_id()).select("id", "fetched_at", *fields, *bounds.values())
    newest = merge_copies(copies, "id", ["fetched_at"], [*fields, *bounds], latest=True)

    def midpoint(measure: str) -> Column:
        low, high = F.col(f"{measure}_lower"), F.col(f"{measure}_upper")
        return F.coalesce((low + high) / 2, low, high, F.lit(0.0))

    spend = F.when(F.col("currency") == "USD", midpoint("spend")).otherwise(0.0)
    return newest.select("id", *columns, midpoint("impressions").alias("impressions"), spend.alias("spend_usd"))


def region_name(region: Column) -> Column:
    """A region's full name where it is given as ``US-`` and a postal code, else as stored."""
    names = F.create_map(*[F.lit(x) for code, name in REGION_NAMES.items() for x in (f"US-{code}", name)])
    return F.coalesce(F.try_element_at(names, region), region)


def delivery_by_state(log: DataFrame) -> DataFrame:
    """Ads, estimated impressions and spend in US dollars per state and month of delivery start.

    Each ad's midpoints are spread over its regions by their shares, which are taken as they are.
    Regions without a name or a numeric share give nothing.
    """
    ads = latest_copies(log, ["ad_delivery_start_time", "delivery_by_region"])
    month = F.substring("ad_delivery_start_time", 1, 7).alias("month")
    shares = ads.select("id", month, "impressions", "spend_usd", F.inline("delivery_by_region"))
    counted = shares.withColumn("share", plain_number(F.col("percentage"))).filter("region IS NOT NULL AND share IS NOT NULL")
    return counted.groupBy(region_name(F.col("region")).alias("state"), "month").agg(
        F.countDistinct("id").alias("ads"), *[F.sum(F.col("share") * F.col(c)).alias(c) for c in ("impressions", "spend_usd")]
    )


def daily_delivery(log: DataFrame) -> DataFrame:
    """Ads and pages running on each day, with impressions and spend spread evenly over an ad's days.

    An ad runs from its start to its stop date, or to the day it was last fetched. Ads are summed
    by their pair of dates, and a page's overlapping runs joined, before anything is spread over
    days: the rows that are spread grow with the calendar, not with the ads.
    """
    ads = latest_copies(log, ["fetched_at", "ad_delivery_start_time", "ad_delivery_stop_time", "page_id"])
    start = date_prefix("ad_delivery_start_time")
    stop = F.greatest(start, F.coalesce(date_prefix("ad_delivery_stop_time"), utc_date("fetched_at")))
    runs = ads.select("id", "page_id", start.alias("start"), stop.alias("stop"), "impressions", "spend_usd").filter("start IS NOT NULL")
    summed = runs.groupBy("start", "stop").agg(F.count("id").alias("ads"), F.sum("impressions").alias("impressions"), F.sum("spend_usd").alias("spend_usd"))

    own = Window.partitionBy("page_id").orderBy("start", "stop")
    before = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    paged = runs.filter("page_id <> ''").select("page_id", "start", "stop").distinct()
    paged = paged.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    paged = paged.withColumn("run", F.sum("apart").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    joined = paged.groupBy("page_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    joined = joined.groupBy("start", "stop").agg(F.count("page_id").alias("pages"))

    both = summed.unionByName(joined, allowMissingColumns=True)
    days = F.datediff("stop", "start") + 1
    daily = both.select(F.explode(F.sequence("start", "stop")).alias("day"), "ads", "pages", *[(F.col(c) / days).alias(c) for c in ("impressions", "spend_usd")])
    return daily.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ads", "pages", "impressions", "spend_usd")])
