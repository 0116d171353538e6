"""Text cleaning, rewriting and statistics as native column expressions.

Regex classes are written out so Spark's Java regex agrees with the Unicode
rules the modelling table was defined with:

* white space is ``[\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]`` (Java's ``\\s`` differs on many
  code points);
* a word character is ``[\\p{L}\\p{N}_]`` (Spark's ``\\w`` is ASCII-only).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
WORD_CHAR = r"[\p{L}\p{N}_]"

# Stopwords removed by the "stopwords removed" text variant (matched as whole,
# exact white-space tokens).
STOPWORDS = (
    "the and for are but not you all can had her was one our out day get has him his how its "
    "now old see two way who did let put say she too use that this with have from they will "
    "been were when what which than about just like also some make need there these would "
    "could should people every after even most must over such very each"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def clean_text(c: Column | str) -> Column:
    """Lower-case, replace ``http...`` / ``www....`` runs by a space, collapse white space.

    Null becomes ``""``. The link match is unanchored (``awww.cute`` gives ``a``);
    HTML, punctuation and emoji stay. Idempotent.
    """
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    s = F.regexp_replace(s, rf"(?:http|www\.){NON_WS}+", " ")
    s = F.regexp_replace(s, rf"{WS}+", " ")
    return F.trim(s)


def without_tags(c: Column | str) -> Column:
    """The text with each stretch from a ``<`` to the next ``>`` replaced by a space."""
    return F.regexp_replace(_col(c), "<[^>]*>", " ")


def normalise_name(c: Column | str) -> Column:
    """Advertiser join key: lower case, surrounding white space removed, null as ``""``."""
    return strip_ws(F.lower(F.coalesce(_col(c), F.lit(""))))


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words (0 for empty or null text)."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(f"{NON_WS}+")), F.lit(0))


def split_words(c: Column | str) -> Column:
    """White-space separated words as an array, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), f"{WS}+"), lambda w: w != "")


def remove_stopwords(c: Column | str, stopwords: Iterable[str] = STOPWORDS) -> Column:
    """Drop tokens exactly equal to a stopword; keep order and repeats."""
    stop = list(stopwords)
    kept = F.filter(split_words(c), lambda w: ~w.isin(stop))
    return F.array_join(kept, " ")


def sponsor_slug(sponsor: Column | str, max_len: int = 30) -> Column:
    """Sponsor as a token-safe slug: lower case, page-URL prefix removed, ``[a-z0-9_]`` only."""
    s = F.lower(F.coalesce(_col(sponsor), F.lit("nan")))
    s = F.regexp_replace(s, r"https?://[^/]+/", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.substring(s, 1, max_len)


def sponsor_prefix(text: Column | str, sponsor: Column | str) -> Column:
    """``SPONSOR_<slug> <text>``; the prefix stays upper case for the vectoriser."""
    return F.concat(F.lit("SPONSOR_"), sponsor_slug(sponsor), F.lit(" "), F.coalesce(_col(text), F.lit("")))


def length_tag(words: Column) -> Column:
    return (
        F.when(words < 20, F.lit("ADLEN_SHORT"))
        .when(words < 80, F.lit("ADLEN_MEDIUM"))
        .otherwise(F.lit("ADLEN_LONG"))
    )


def length_bucket(text: Column | str) -> Column:
    """Prepend ``ADLEN_SHORT`` (< 20 words), ``ADLEN_MEDIUM`` (< 80) or ``ADLEN_LONG``."""
    return F.concat(length_tag(word_count(text)), F.lit(" "), F.coalesce(_col(text), F.lit("")))


def text_stats(text: Column | str) -> dict[str, Column]:
    """Five length and punctuation features of a text, by output name."""
    t = F.coalesce(_col(text), F.lit(""))
    chars = F.length(t).cast("double")
    words = word_count(t).cast("double")
    return {
        "log_chars": F.log1p(chars),
        "log_words": F.log1p(words),
        "excl": F.regexp_count(t, F.lit("!")).cast("double") / (words + 1),
        "quest": F.regexp_count(t, F.lit(r"\?")).cast("double") / (words + 1),
        "caps": F.regexp_count(t, F.lit("[A-Z]")).cast("double") / (chars + 1),
    }


TEXT_STAT_NAMES = ("log_chars", "log_words", "excl", "quest", "caps")
