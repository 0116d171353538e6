"""From a loosely named ad export to the clean, split modelling table.

Everything here is narrow (no shuffle): column resolution inspects the schema on
the driver, then one projection and one filter run per partition, so the job
scales with the number of input files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.parsing import extract_state, parse_delivery_start, range_midpoint, utc_text
from adreach.functions.text import clean_text

# Column aliases per role; the first alias present wins, names compared ignoring case.
TEXT_ALIASES = ("ad_creative_body", "ad_text", "creative_body", "body", "text", "message", "ad_copy")
SPONSOR_ALIASES = ("page_name", "sponsor", "advertiser_name", "byline", "page")
DATE_ALIASES = ("ad_delivery_start_time", "delivery_start", "start_date", "ad_creation_time", "date")
IMPRESSIONS_ALIASES = ("impressions", "impression_range", "impressions_range", "estimated_audience_size")
SPEND_ALIASES = ("spend", "spend_range", "amount_spent")
STATE_ALIASES = ("state", "region", "region_distribution", "geo", "location")

ROLES = {
    "text": TEXT_ALIASES,
    "sponsor": SPONSOR_ALIASES,
    "date": DATE_ALIASES,
    "impressions": IMPRESSIONS_ALIASES,
    "spend": SPEND_ALIASES,
    "state": STATE_ALIASES,
}
REQUIRED_ROLES = ("text", "impressions")
ABSENT_DEFAULTS = {"sponsor": "unknown", "state": "unknown", "date": None, "spend": None}

PROCESSED_COLUMNS = (
    "text", "sponsor", "state", "impressions_mid", "log_impressions_mid",
    "spend_mid", "delivery_start", "split",
)
TRAIN, VAL, TEST = "train", "val", "test"


def find_column(columns: list[str], aliases: tuple[str, ...]) -> str | None:
    """The column with the best-ranked alias as its name, ignoring case; of equal names the last."""
    ranks = [alias.lower() for alias in aliases]
    named = [(ranks.index(c.lower()), -place, c) for place, c in enumerate(columns) if c.lower() in ranks]
    return min(named)[2] if named else None


def resolve_roles(df: DataFrame) -> dict[str, str | None]:
    """Map each role to the column that carries it; raise if text or impressions has none."""
    found = {role: find_column(df.columns, aliases) for role, aliases in ROLES.items()}
    missing = [r for r in REQUIRED_ROLES if found[r] is None]
    if missing:
        raise ValueError(
            f"no column for {', '.join(missing)}; expected one of "
            + "; ".join(f"{r}: {', '.join(ROLES[r])}" for r in missing)
        )
    return found


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def resolve_ad_columns(df: DataFrame, id_col: str | None = "row_no") -> DataFrame:
    """The six roles as string columns (unchanged values), plus the id column if given."""
    found = resolve_roles(df)
    cols = [_quoted(id_col).alias(id_col)] if id_col else []
    for role in ROLES:
        if found[role] is not None:
            cols.append(_quoted(found[role]).cast("string").alias(role))
        else:
            cols.append(F.lit(ABSENT_DEFAULTS[role]).cast("string").alias(role))
    return df.select(*cols)


def year_start(year: int) -> Column:
    return F.lit(datetime(year, 1, 1, tzinfo=timezone.utc))


def split_bucket(key_parts: list[Column]) -> Column:
    """First 8 hex digits of the MD5 of ``'|'``-joined parts, as an integer, modulo 100."""
    key = F.concat_ws("|", *key_parts)
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_label(bucket: Column) -> Column:
    """70 / 15 / 15: train below 70, val below 85, test otherwise."""
    return F.when(bucket < 70, F.lit(TRAIN)).when(bucket < 85, F.lit(VAL)).otherwise(F.lit(TEST))


def split_key_parts(id_col: str | None, text: Column, sponsor: Column, start: Column) -> list[Column]:
    """Identity and content of a row as the split hash sees it (null sponsor ``nan``, null date ``NaT``)."""
    parts = [F.col(id_col).cast("string")] if id_col else []
    return parts + [
        F.coalesce(text, F.lit("")),
        F.coalesce(sponsor, F.lit("nan")),
        F.coalesce(utc_text(start), F.lit("NaT")),
    ]


def _typed(df: DataFrame, id_col: str | None) -> DataFrame:
    """Resolved roles parsed into typed modelling columns, all rows kept.

    What the filters of the modelling table read is parsed into one struct and unpacked by ``inline``:
    no filter moves below that, so each value is parsed once, and the other columns only for rows kept.
    """
    r = resolve_ad_columns(df, id_col)
    keep = [id_col] if id_col else []
    checked = F.struct(
        clean_text("text").alias("_text"),
        range_midpoint("impressions").alias("impressions_mid"),
        parse_delivery_start("date").alias("delivery_start"),
    )
    return r.select(*keep, "sponsor", "state", "spend", F.inline(F.array(checked))).select(
        *keep,
        F.col("_text").alias("text"),
        "sponsor",
        extract_state("state").alias("state"),
        "impressions_mid",
        range_midpoint("spend").alias("spend_mid"),
        "delivery_start",
        F.log1p("impressions_mid").alias("log_impressions_mid"),
    )


def _reason(has_date: bool, min_year: int | None, max_year: int | None, min_text_len: int) -> Column:
    """The first rule a row fails, or null when it is kept."""
    reason = F.when(F.col("impressions_mid").isNull(), F.lit("no_target")).when(
        F.length("text") < min_text_len, F.lit("short_text")
    )
    if has_date and min_year is not None and max_year is not None:
        start = F.col("delivery_start")
        reason = reason.when(start.isNull(), F.lit("bad_date")).when(
            (start < year_start(min_year)) | (start >= year_start(max_year + 1)), F.lit("out_of_window")
        )
    return reason


def _checked(df: DataFrame, id_col: str | None, min_year: int | None, max_year: int | None, min_text_len: int) -> DataFrame:
    has_date = resolve_roles(df)["date"] is not None
    return _typed(df, id_col).withColumn("reason", _reason(has_date, min_year, max_year, min_text_len))


def prepare_ads(
    df: DataFrame,
    id_col: str | None = "row_no",
    min_year: int | None = 2022,
    max_year: int | None = 2023,
    min_text_len: int = 20,
) -> DataFrame:
    """The modelling table: cleaned text, target, filters and a repeatable split.

    Keeps rows with an impressions midpoint, cleaned text of at least
    ``min_text_len`` characters and, when a date column exists and both year
    bounds are set, a delivery start within ``[min_year, max_year]`` in UTC.
    The split hashes the row's id (when given) and content, so it never depends
    on row order or on other rows.
    """
    kept = _checked(df, id_col, min_year, max_year, min_text_len).filter(F.col("reason").isNull())
    bucket = split_bucket(split_key_parts(id_col, F.col("text"), F.col("sponsor"), F.col("delivery_start")))
    keep = [id_col] if id_col else []
    return kept.select(*keep, *[c for c in PROCESSED_COLUMNS if c != "split"], split_label(bucket).alias("split"))


def prepare_rejects(
    df: DataFrame,
    id_col: str = "row_no",
    min_year: int | None = 2022,
    max_year: int | None = 2023,
    min_text_len: int = 20,
) -> DataFrame:
    """Rows ``prepare_ads`` drops, each with the first rule it failed."""
    checked = _checked(df, id_col, min_year, max_year, min_text_len)
    return checked.filter(F.col("reason").isNotNull()).select(id_col, "reason")


def assign_split(prepared: DataFrame, id_col: str | None = "row_no") -> DataFrame:
    """Bucket (0-99) and split label of each prepared row."""
    bucket = split_bucket(split_key_parts(id_col, F.col("text"), F.col("sponsor"), F.col("delivery_start")))
    keep = [id_col] if id_col else []
    return prepared.select(*keep, bucket.alias("bucket")).withColumn("split", split_label(F.col("bucket")))


def split_counts(prepared: DataFrame) -> DataFrame:
    """Rows per split value present."""
    return prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ``ValueError`` if ``df`` has no row (stops at the first row found)."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")


def select_split(prepared: DataFrame, splits: tuple[str, ...] = (TRAIN, VAL), check: bool = True) -> DataFrame:
    """Rows of the given splits with null text made empty; refuse an empty split."""
    out = prepared.filter(F.col("split").isin(*splits)).withColumn("text", F.coalesce("text", F.lit("")))
    if check:
        for s in splits:
            require_rows(out.filter(F.col("split") == s), f"{s} split")
    return out
