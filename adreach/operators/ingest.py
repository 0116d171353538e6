"""Ingest-side steps over the ad log and response pages: valid ids, keep-first
de-duplication, crediting ads to search terms, delivery windows and quality counts.

Keep-first is written as ``min(struct(order..., payload...))`` per id: a hash
aggregate with map-side partial aggregation, so repeated copies collapse before
the shuffle and no per-id sort is needed. Ties on the order columns resolve
deterministically by the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.parsing import date_prefix, first_body, let
from adreach.functions.text import WORD_CHAR, strip_ws
from adreach.operators.ordering import positions, running_total
from adreach.sources.ads import AD_FIELD_NAMES

NON_WORD = r"[^\p{L}\p{N}_]"

# Up to this many search terms are sent to the texts; with more, both are shuffled by the words.
SENT_TERMS = 200_000


def valid_id(c: Column | str = "id") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


def distinct_ad_ids(log: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty ids (exact strings)."""
    return log.select("id").filter(valid_id()).distinct()


def exclude_seen_ads(ads: DataFrame, log: DataFrame) -> DataFrame:
    """Ads with a valid id the log does not hold yet; repeats among ``ads`` are kept."""
    return ads.filter(valid_id()).join(distinct_ad_ids(log), "id", "left_anti")


def keep_first(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row smallest by ``order``, remaining ties by ``payload`` (nulls first).

    A partially aggregated ``min`` of a struct, so a key with very many rows costs one
    partial row per task instead of a window over all its rows.
    """
    cols = order + [c for c in payload if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def merge_copies(df: DataFrame, key: str, order: list[str], payload: list[str], latest: bool = False) -> DataFrame:
    """One row per ``key``: its first copy by ``order`` (the last with ``latest``), copies still tied filling each other's nulls.

    Where tied copies hold different values, the smallest counts (the largest with ``latest``).
    Each column is a partially aggregated ``min`` or ``max`` of its own, so a key with very many
    copies costs one partial row per task.
    """
    pick = F.max if latest else F.min
    place = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(key).agg(
        pick(place).alias("_place"),
        *[pick(F.when(F.col(c).isNotNull(), F.struct(place.alias("place"), F.col(c).alias("value")))).alias(f"_{c}") for c in payload],
    )
    values = [F.when(F.col(f"_{c}.place") == F.col("_place"), F.col(f"_{c}.value")).alias(c) for c in payload]
    return best.select(key, *[F.col(f"_place.{c}").alias(c) for c in order], *values)


def dedupe_ads_keep_first(log: DataFrame) -> DataFrame:
    """One row per valid id: the earliest fetched copy (then lowest term, then batch)."""
    flat = log.filter(valid_id()).select(
        "id", "fetched_at", "term_pos", "batch_no", "page_id", "page_name",
        F.col("impressions.lower_bound").alias("impressions_lower"),
        F.col("impressions.upper_bound").alias("impressions_upper"),
    )
    return keep_first(flat, "id", ["fetched_at", "term_pos", "batch_no"], ["page_id", "page_name", "impressions_lower", "impressions_upper"])


def whole_first_copies(log: DataFrame) -> DataFrame:
    """All ad fields of the copy that :func:`dedupe_ads_keep_first` keeps; copies still tied fill each other's nulls."""
    payload = [c for c in AD_FIELD_NAMES if c != "id"]
    return merge_copies(log.filter(valid_id()), "id", ["fetched_at", "term_pos", "batch_no"], payload).select(*AD_FIELD_NAMES)


def union_ad_batches(log: DataFrame, page_ads: DataFrame) -> DataFrame:
    """All ads of the log and the pages, unique by id; lowest term, then earliest fetch,
    then the log's copy wins."""
    cols = ["id", "term_pos", "fetched_at", "page_id"]
    both = log.select(*cols, F.lit(0).alias("_src")).unionByName(page_ads.select(*cols, F.lit(1).alias("_src")))
    best = keep_first(both.filter(valid_id()), "id", ["term_pos", "fetched_at", "_src"], ["page_id"])
    return best.select("id", "term_pos", "fetched_at", F.when(F.col("_src") == 0, "log").otherwise("pages").alias("source"), "page_id")


def parse_search_terms(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Terms of a term file in file order: stripped lines, skipping blanks and ``#`` comments.

    ``pos`` is the 0-based rank of the line among kept lines, numbered by range
    partitions (no single-task window). Raises ``ValueError`` when no term is left.
    """
    kept = lines.select(F.col(line_no).alias("line_no"), strip_ws(F.col(line)).alias("term")).filter(
        (F.col("term") != "") & ~F.col("term").startswith("#")
    )
    if kept.isEmpty():
        raise ValueError("the term file holds no term")
    numbered = positions(kept, [F.col("line_no")], "pos")
    return numbered.select((F.col("pos") - 1).alias("pos"), "term", "line_no")


def new_ads_per_term(log: DataFrame, terms: DataFrame) -> DataFrame:
    """Each distinct valid id credited to its smallest ``term_pos``; ads per term, zeros kept.

    ``terms`` has ``term_pos`` and ``term``.
    """
    credit = log.filter(valid_id()).groupBy("id").agg(F.min("term_pos").alias("term_pos"))
    per_term = credit.groupBy("term_pos").agg(F.count(F.lit(1)).alias("new_ads"))
    return terms.join(per_term, "term_pos", "left").select(
        "term_pos", "term", F.coalesce("new_ads", F.lit(0)).cast("long").alias("new_ads")
    )


def running_new_ads(per_term: DataFrame) -> DataFrame:
    """Running total of ``new_ads`` in ``term_pos`` order (one row per term of the term file)."""
    return running_total(per_term, [F.col("term_pos")], "new_ads", "total_new").withColumn("total_new", F.col("total_new").cast("long"))


def log_terms(search_terms: DataFrame) -> DataFrame:
    """Real terms of the stored term table: lines with a ``term_pos``, stripped."""
    return search_terms.filter(F.col("term_pos").isNotNull()).select("term_pos", strip_ws(F.col("line")).alias("term"))


def overlaps(start: Column, stop: Column, date_min: str, date_max: str) -> Column:
    """Whether a delivery from ``start`` to ``stop`` (null: still running) meets the dates; a null start doesn't."""
    lo, hi = F.lit(date_min).cast("date"), F.lit(date_max).cast("date")
    return start.isNotNull() & (start <= hi) & (stop.isNull() | (stop >= lo))


def filter_delivery_window(log: DataFrame, date_min: str = "2022-01-01", date_max: str = "2023-12-31") -> DataFrame:
    """Ads (first copy per id) whose delivery interval overlaps ``[date_min, date_max]``.

    A null stop means still running; an unparseable start drops the ad.
    """
    first = keep_first(
        log.filter(valid_id()),
        "id",
        ["fetched_at", "term_pos", "batch_no"],
        ["ad_delivery_start_time", "ad_delivery_stop_time"],
    )
    dated = first.select("id", date_prefix("ad_delivery_start_time").alias("start"), date_prefix("ad_delivery_stop_time").alias("stop"))
    return dated.filter(overlaps(F.col("start"), F.col("stop"), date_min, date_max))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def late_ads_per_batch(log: DataFrame, days: int = 90) -> DataFrame:
    """Per fetch batch: rows, distinct valid ids fetched more than ``days`` after creation,
    and the earliest creation date."""
    created = date_prefix("ad_creation_time")
    rows = log.select("batch_no", "id", created.alias("created"), utc_date("fetched_at").alias("fetched"))
    late = F.col("created").isNotNull() & (F.datediff("fetched", "created") > days) & valid_id()
    return rows.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(late, F.col("id"))).alias("late_ads"),
        F.min("created").alias("min_created"),
    )


def ad_log_quality(log: DataFrame) -> DataFrame:
    """Per fetch batch: rows, missing ids, repeated rows, missing bodies and missing reach."""
    no_reach = F.col("impressions").isNull() | (F.col("impressions.lower_bound").isNull() & F.col("impressions.upper_bound").isNull())
    counted = log.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid_id()).alias("no_id"),
        F.countDistinct(F.when(valid_id(), F.col("id"))).alias("_ids"),
        F.count_if(first_body("ad_creative_bodies") == "").alias("no_body"),
        F.count_if(no_reach).alias("no_reach"),
    )
    return counted.select(
        "batch_no", "rows", "no_id", (F.col("rows") - F.col("_ids") - F.col("no_id")).alias("repeat_rows"), "no_body", "no_reach"
    )


def _word_spans(text: Column, max_words: int) -> Column:
    """Distinct exact substrings of ``text`` that start at a word run and span 1..max_words runs.

    The text is cut at every word / non-word boundary, so pieces alternate between
    word runs and separators and a span of ``k`` runs is ``2k - 1`` pieces. The
    pieces are bound once (``let``) so the lambdas do not re-split the text.
    """
    boundary = rf"(?<={WORD_CHAR})(?={NON_WORD})|(?<={NON_WORD})(?={WORD_CHAR})"

    def spans(pieces: Column) -> Column:
        n = F.size(pieces)

        def spans_from(i: Column) -> Column:
            ks = F.sequence(F.lit(1), F.least(F.lit(max_words), F.floor((n - i + 2) / 2).cast("int")))
            return F.transform(ks, lambda k: F.array_join(F.slice(pieces, i, 2 * k - 1), ""))

        starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.get(pieces, i - 1).rlike(f"^{WORD_CHAR}"))
        return F.array_distinct(F.flatten(F.transform(starts, spans_from)))

    return let(F.split(text, boundary), spans)


def term_hits(ads: DataFrame, terms: DataFrame, text_col: str = "text", id_col: str = "row_no") -> DataFrame:
    """``id_col, pos, phrase`` of each term that a text holds as a whole-word phrase, ignoring case.

    Each text yields its distinct word-run spans up to the longest term's length;
    an equi-join with the lower-cased terms replaces any text-by-term comparison,
    so the work grows with text length, not with texts times terms. An id may have several
    texts; a hit can come back more than once. A term that starts or ends with another character, such as ``c++``, is found by its
    words and then looked up in the texts that hold them. A term without any word
    character matches nothing.
    """
    lowered = terms.select("pos", F.lower("term").alias("phrase"))
    lowered = lowered.withColumn("words", F.regexp_extract("phrase", f"(?s){WORD_CHAR}(?:.*{WORD_CHAR})?", 0)).filter("words <> ''")
    words_per_term = F.size(F.regexp_extract_all(F.col("phrase"), F.lit(f"{WORD_CHAR}+"), 0))
    longest, with_signs, n_terms = lowered.agg(F.max(words_per_term), F.count_if(F.col("words") != F.col("phrase")), F.count("phrase")).first()
    texts = ads.select(id_col, F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_text"))
    spans = texts.select(id_col, F.explode(_word_spans(F.col("_text"), int(longest or 1))).alias("words"))
    # Spark takes the spans to be as small as the stored texts, so without a hint it may gather them all on the driver.
    hits = spans.join(lowered.hint("broadcast" if n_terms <= SENT_TERMS else "merge"), "words")
    if with_signs:
        whole = F.concat(F.lit(f"(?<!{WORD_CHAR})\\Q"), "phrase", F.lit(f"\\E(?!{WORD_CHAR})"))
        found = hits.filter("words <> phrase").join(texts.hint("merge"), id_col).filter(F.regexp("_text", whole)).drop("_text")
        hits = hits.filter("words = phrase").unionByName(found)
    return hits.select(id_col, "pos", "phrase")


def match_search_terms(ads: DataFrame, terms: DataFrame, text_col: str = "text", id_col: str = "row_no") -> DataFrame:
    """Ads whose text holds a term: ``id_col``, ``first_pos`` (smallest position of a found term) and ``n_terms``."""
    return term_hits(ads, terms, text_col, id_col).groupBy(id_col).agg(
        F.min("pos").cast("long").alias("first_pos"), F.countDistinct("phrase").cast("long").alias("n_terms")
    )
