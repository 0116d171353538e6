"""Loosely typed text parsed into typed values: numeric ranges, region lists,
dates and report amounts.

Dict and list text may be JSON or a Python literal (single quotes, ``None``,
``True``). It is read with ``from_json(..., 'variant')`` so a numeric ``0`` stays
distinguishable from the text ``"0"``; malformed text parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.text import _col, strip_ws

# A plain decimal number as Python's float() reads it: sign, digits, fraction, exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An unsigned number inside free text: a digit, then digits or commas, optional fraction.
NUMBER_IN_TEXT = r"[0-9][0-9,]*\.?[0-9]*"

LOWER_KEYS = ("lower_bound", "lower", "min")
UPPER_KEYS = ("upper_bound", "upper", "max")
REGION_KEYS = ("region", "name", "state")

# A dict of just a lower and an upper bound, both numbers other than a bare 0: its numbers are its bounds, in order.
_VALUE = rf"""(?:'{NUMBER_IN_TEXT}'|"{NUMBER_IN_TEXT}"|[1-9][0-9]{{0,14}})"""
PLAIN_DICT = rf"""^\{{ *["'](?:{"|".join(LOWER_KEYS)})["'] *: *{_VALUE} *, *["'](?:{"|".join(UPPER_KEYS)})["'] *: *{_VALUE} *\}}$"""


def plain_number(c: Column) -> Column:
    """The text as a double when it is a plain number (whitespace allowed around it), else null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def python_literal_as_json(c: Column) -> Column:
    """Rewrite Python's ``None`` / ``True`` / ``False`` so a JSON reader accepts the text."""
    s = F.regexp_replace(c, r"\bNone\b", "null")
    s = F.regexp_replace(s, r"\bTrue\b", "true")
    return F.regexp_replace(s, r"\bFalse\b", "false")


def parse_loose_json(c: Column) -> Column:
    """JSON or Python-literal text as a VARIANT; null when it does not parse."""
    return F.from_json(python_literal_as_json(c), "variant", {"allowSingleQuotes": "true"})


NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_numeric_type(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def _truthy(value: Column, vtype: Column) -> Column:
    """Python truthiness of a VARIANT (null, "", 0, false, [] and {} are false), given its type name."""
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull() | (vtype == "VOID"), F.lit(False))
        .when(vtype == "STRING", F.length(as_text) > 0)
        .when(vtype == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(_is_numeric_type(vtype), F.try_variant_get(value, "$", "double") != 0)
        .otherwise(~as_text.isin("[]", "{}"))
    )


def _bound_number(value: Column, vtype: Column) -> Column:
    """float(str(v).replace(',', '')) for a chosen bound; null where that would fail."""
    text = F.regexp_replace(F.try_variant_get(value, "$", "string"), ",", "")
    return F.when(_is_numeric_type(vtype), F.try_variant_get(value, "$", "double")).when(vtype == "STRING", plain_number(text))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Spark SQL has no ``let``; binding through a one-element ``transform`` keeps a
    value that several rules read as one sub-expression, so plans stay small even
    when the optimizer inlines the result into filters.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _first_truthy(obj: Column, keys: tuple[str, ...]) -> Column:
    """``struct<v variant, t string>`` of the first key of ``obj`` with a truthy value, else null."""
    entries = F.array(*[F.struct(F.try_variant_get(obj, f"$.{k}", "variant").alias("v")) for k in keys])
    typed = F.transform(entries, lambda e: F.struct(e["v"].alias("v"), F.schema_of_variant(e["v"]).alias("t")))
    return F.get(F.filter(typed, lambda e: F.coalesce(_truthy(e["v"], e["t"]), F.lit(False))), 0)


def _bounds(s: Column) -> Column:
    def from_dict(v: Column) -> Column:
        is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        picks = F.struct(_first_truthy(v, LOWER_KEYS).alias("lo"), _first_truthy(v, UPPER_KEYS).alias("up"), is_obj.alias("obj"))

        def numbers(z: Column) -> Column:
            lo_n = _bound_number(z["lo"]["v"], z["lo"]["t"])
            up_n = _bound_number(z["up"]["v"], z["up"]["t"])
            ok = z["obj"] & (z["lo"].isNull() | lo_n.isNotNull()) & (z["up"].isNull() | up_n.isNotNull())
            return F.struct(ok.alias("ok"), lo_n.alias("lower"), up_n.alias("upper"))

        return let(picks, numbers)

    def number(x: Column) -> Column:
        return F.regexp_replace(x, ",", "").try_cast("double")

    def from_text(found: Column) -> Column:
        up = F.when(F.size(found) == 1, F.get(found, 0)).otherwise(F.get(found, 1))
        return F.struct(number(F.get(found, 0)).alias("lower"), number(up).alias("upper"))

    in_text = let(F.regexp_extract_all(s, F.lit(NUMBER_IN_TEXT), 0), from_text)
    other_dict = s.startswith("{") & s.endswith("}") & ~s.rlike(PLAIN_DICT)

    def from_parsed(d: Column) -> Column:
        return F.when(d["ok"], F.struct(d["lower"].alias("lower"), d["upper"].alias("upper"))).otherwise(in_text)

    return F.when(other_dict, let(let(parse_loose_json(s), from_dict), from_parsed)).otherwise(in_text)


def range_bounds(c: Column | str) -> Column:
    """``struct<lower double, upper double>`` read from range text in any of its shapes.

    First rule that applies: null or blank gives no bounds; a ``{...}`` dict gives
    the first truthy of ``lower_bound``/``lower``/``min`` and of
    ``upper_bound``/``upper``/``max`` (commas removed), unless a chosen bound is
    not a number; otherwise the first one or two unsigned numbers in the text
    (one number is both bounds). Suffixes such as ``K`` are ignored.
    """
    return let(strip_ws(F.coalesce(_col(c).cast("string"), F.lit(""))), _bounds)


def midpoint(bounds: Column) -> Column:
    """Mean of both bounds, else the one that exists, else null."""
    def mean(b: Column) -> Column:
        return F.coalesce((b["lower"] + b["upper"]) / 2.0, b["lower"], b["upper"])

    return let(bounds, mean)


def range_midpoint(c: Column | str) -> Column:
    """Midpoint of the range text: the impressions or spend target before the log."""
    return midpoint(range_bounds(c))


def log_measure(c: Column | str) -> Column:
    """ln(1 + x); null stays null."""
    return F.log1p(_col(c))


def extract_state(c: Column | str) -> Column:
    """State named by a region list or a bare region text.

    Null or blank gives ``unknown``. A ``[...]`` list whose first element is a
    record gives that record's first truthy ``region``/``name``/``state``,
    stripped; anything else is returned stripped, ``[]`` included.
    """
    def from_text(s: Column) -> Column:
        first = F.try_variant_get(F.when(s.startswith("[") & s.endswith("]"), parse_loose_json(s)), "$[0]", "variant")

        def from_first(v: Column) -> Column:
            chosen = F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), _first_truthy(v, REGION_KEYS))
            return let(chosen, lambda ch: F.when(ch.isNotNull(), strip_ws(F.try_variant_get(ch["v"], "$", "string"))))

        return F.when(s == "", F.lit("unknown")).otherwise(F.coalesce(let(first, from_first), s))

    return let(strip_ws(F.coalesce(_col(c).cast("string"), F.lit(""))), from_text)


def top_region(regions: Column | str) -> Column:
    """Region with the largest numeric share, prefix up to the first hyphen removed.

    ``""`` for a null or empty list, or when any share is null or not a number;
    the earliest element wins ties; a null region gives ``""``.
    """
    arr = _col(regions)

    def share(x: Column) -> Column:
        return plain_number(x.getField("percentage"))

    all_numeric = F.forall(arr, lambda x: x.isNull() | share(x).isNotNull())
    ranked = F.transform(
        arr,
        lambda x, i: F.struct(
            F.when(x.isNull(), F.lit(0.0)).otherwise(share(x)).alias("share"),
            (-i).alias("neg_pos"),
            F.coalesce(x.getField("region"), F.lit("")).alias("region"),
        ),
    )
    best = F.array_max(ranked).getField("region")
    return (
        F.when(arr.isNull() | (F.size(arr) == 0) | ~all_numeric, F.lit(""))
        .otherwise(F.regexp_replace(best, r"^[^-]*-", ""))
    )


def parse_delivery_start(c: Column | str) -> Column:
    """Delivery start text as a UTC timestamp, null when it is not a date.

    Accepts ISO dates, ISO date-times with or without an offset (no offset means
    UTC), then ``M/d/yyyy``. Independent of the session time zone.
    """
    s = strip_ws(_col(c))
    utc = F.concat(s, F.lit(" +0000"))
    return F.coalesce(
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd Z")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mm:ss Z")),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mm:ss Z")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd['T'][ ]HH:mm[:ss][.SSSSSS][ ]XXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd['T'][ ]HH:mm[:ss][.SSSSSS][ ]Z")),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd['T'][ ]HH:mm[:ss][.SSSSSS] Z")),
        F.try_to_timestamp(utc, F.lit("M/d/yyyy Z")),
    )


def utc_text(ts: Column | str) -> Column:
    """Timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    secs = F.unix_seconds(_col(ts))
    days = F.floor(secs / 86400)
    rem = secs - days * 86400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "),
        two(F.floor(rem / 3600)), F.lit(":"), two(F.floor(rem % 3600 / 60)), F.lit(":"), two(rem % 60),
    )


def date_prefix(c: Column | str) -> Column:
    """The first ten characters of a date text as a DATE, null when not ``yyyy-MM-dd``."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def parse_amount(c: Column | str) -> Column:
    """Report amount with commas removed as a double when it is a plain number, else 0."""
    t = F.regexp_replace(_col(c), ",", "")
    return F.coalesce(F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")), F.lit(0.0))


def first_body(bodies: Column | str) -> Column:
    """First non-empty string of a list of creative bodies, else ``""``; no trimming."""
    arr = _col(bodies)
    return F.coalesce(F.get(F.filter(arr, lambda x: x.isNotNull() & (x != "")), 0), F.lit(""))


def to_json_text(c: Column | str) -> Column:
    """JSON text of a nested value; null becomes ``""``."""
    return F.coalesce(F.to_json(_col(c), {"ignoreNullFields": "false"}), F.lit(""))
