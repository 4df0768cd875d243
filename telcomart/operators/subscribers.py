"""Subscriber mastering: conform the partner feeds, choose one master row
per mobile number and publish the subscriber dimension.

Survivorship order within a number: higher source priority first, then the
latest SIM activation (missing dates last), then source order, then the row's
position in its file. The master is a whole row; nothing is filled in from
the rows it beat.

Skew: every blank or unreadable number shares the key ``''``, so one key may
hold a large share of all rows. Master choice is therefore a ``min`` over a
struct sort key -- a partial aggregate that collapses the hot key on the map
side -- and audit flags are joined back on the unique row identity rather
than on the number. Per-number ranks use range partitioning on the full sort
key (see :mod:`telcomart.operators.sequence`), never a window over the number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcomart.config import FeedSpec
from telcomart.functions.dates import parse_day_month_year
from telcomart.functions.phone import is_standard_msisdn, normalize_msisdn
from telcomart.operators.sequence import number_by_unique_key, rank_within_groups

RAW_ATTRIBUTES = (
    ("raw_phone", "cell_phone_number"),
    ("raw_first_name", "first_name"),
    ("raw_last_name", "last_name"),
    ("raw_birth_date", "date_of_birth"),
    ("raw_activation_date", "sim_activation_date"),
    ("raw_region", "region"),
)

STAGED_COLUMNS = (
    "source_system_name",
    "uniqueid",
    "line_no",
    *(raw for raw, _ in RAW_ATTRIBUTES),
)

STANDARD_COLUMNS = (
    "source_system_name",
    "line_no",
    "cell_phone_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
    "source_priority",
)

AUDIT_COLUMNS = (
    "unique_id",
    "cell_phone_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
    "source_system_name",
    "is_master_record",
)

DIMENSION_COLUMNS = (
    "cell_phone_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
    "source_system_name",
)

_PAYLOAD = (
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
    "source_system_name",
)


def _source_or_null(df: DataFrame, column: str | None) -> Column:
    if column is None:
        return F.lit(None).cast("string")
    return F.col(column).cast("string")


def raw_feed_rows(
    df: DataFrame, spec: FeedSpec, source_order: int, extra: Sequence[str] = ()
) -> DataFrame:
    """One feed's rows with its columns mapped to the raw canonical names,
    values untouched; ``extra`` columns are carried through."""
    return df.select(
        *extra,
        F.lit(spec.name).alias("source_system_name"),
        F.lit(source_order).alias("source_order"),
        F.col(spec.order_col).cast("bigint").alias("line_no"),
        *(_source_or_null(df, spec.source(attr)).alias(raw) for raw, attr in RAW_ATTRIBUTES),
    )


def union_feeds(frames: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """All feeds stacked by name in source order (repeats kept)."""
    parts = [raw_feed_rows(df, spec, i) for i, (spec, df) in enumerate(frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_feed_rows(frames: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Every feed row as landed, with ``uniqueid`` numbering each feed's rows
    1..n in file order. The number of groups is the number of feeds, so the
    group-start table is broadcast."""
    raw = union_feeds(frames)
    ranked = rank_within_groups(
        raw, ["source_order"], ["line_no"], "uniqueid", groups_bounded=True
    )
    return ranked.withColumn("uniqueid", F.col("uniqueid").cast("bigint")).select(
        *STAGED_COLUMNS, "source_order"
    )


def standardize(raw: DataFrame, frames: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Conformed rows: normalised number, parsed dates, source priority.

    ``raw`` is :func:`union_feeds` output (or staged rows); keeps
    ``source_order`` for survivorship ties.
    """
    priority = F.create_map(
        *[x for spec, _ in frames for x in (F.lit(spec.name), F.lit(spec.priority))]
    )
    return raw.select(
        "source_system_name",
        "line_no",
        normalize_msisdn("raw_phone").alias("cell_phone_number"),
        F.col("raw_first_name").alias("first_name"),
        F.col("raw_last_name").alias("last_name"),
        parse_day_month_year("raw_birth_date").alias("date_of_birth"),
        parse_day_month_year("raw_activation_date").alias("sim_activation_date"),
        F.col("raw_region").alias("region"),
        F.try_element_at(priority, F.col("source_system_name")).cast("int").alias("source_priority"),
        "source_order",
    )


def standardize_subscribers(frames: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """The feeds conformed to one schema, before de-duplication."""
    return standardize(union_feeds(frames), frames)


def survivorship_order() -> list[Column]:
    """Sort order that puts a number's master row first (total with
    ``source_order`` and ``line_no``)."""
    return [
        F.col("source_priority").desc_nulls_last(),
        F.col("sim_activation_date").desc_nulls_last(),
        F.col("source_order").asc(),
        F.col("line_no").asc(),
    ]


def _survivorship_key() -> Column:
    """Ascending struct equivalent of :func:`survivorship_order`, with no
    nulls, so ``min`` picks the master."""
    days = F.datediff(F.col("sim_activation_date"), F.lit("1970-01-01").cast("date"))
    return F.struct(
        F.coalesce(-F.col("source_priority"), F.lit(1 << 30)).alias("k_priority"),
        F.col("sim_activation_date").isNull().cast("int").alias("k_no_date"),
        F.coalesce(-days, F.lit(0)).alias("k_days"),
        F.col("source_order").alias("source_order"),
        F.col("line_no").alias("line_no"),
    )


def master_rows(standard: DataFrame) -> DataFrame:
    """One row per number: the master's key and payload (partial aggregate)."""
    best = standard.groupBy("cell_phone_number").agg(
        F.min(F.struct(_survivorship_key().alias("k"), *[F.col(c) for c in _PAYLOAD])).alias("m")
    )
    return best.select(
        "cell_phone_number",
        F.col("m.k.source_order").alias("source_order"),
        F.col("m.k.line_no").alias("line_no"),
        *[F.col(f"m.{c}").alias(c) for c in _PAYLOAD],
    )


def subscriber_dimension(standard: DataFrame) -> DataFrame:
    """The master row of every number, exactly one per ``cell_phone_number``."""
    return master_rows(standard).select(*DIMENSION_COLUMNS)


def flag_masters(standard: DataFrame, masters: DataFrame | None = None) -> DataFrame:
    """Every conformed row with ``is_master_record`` true for exactly one row
    per number. The flag is joined on (source_order, line_no), a unique row
    identity, so a hot number does not concentrate in one task."""
    masters = masters if masters is not None else master_rows(standard)
    ids = masters.select("source_order", "line_no", F.lit(True).alias("is_master_record"))
    return standard.join(ids, ["source_order", "line_no"], "left").withColumn(
        "is_master_record", F.coalesce(F.col("is_master_record"), F.lit(False))
    )


def master_audit(standard: DataFrame) -> DataFrame:
    """The audit table: all rows, master flags, and ``unique_id`` numbering
    rows 1..N by source order then file order (``line_no`` is unique within
    a feed)."""
    flagged = flag_masters(standard)
    # Flagging keeps every row, so the keys can be checked on the conformed
    # rows (two columns of the scan) instead of the flagged result.
    numbered = number_by_unique_key(
        flagged, "line_no", "unique_id", group="source_order", keys_from=standard.select("source_order", "line_no")
    )
    return numbered.select(*AUDIT_COLUMNS)


def masters_from_audit(audit: DataFrame) -> DataFrame:
    """The dimension as a filter over a stored audit table."""
    return audit.where(F.col("is_master_record")).select(*DIMENSION_COLUMNS)


def survivorship_rank(standard: DataFrame) -> DataFrame:
    """Each row's 1-based position within its number in survivorship order,
    and the number's row count; rank 1 is the master."""
    # Only the key and order columns are numbered (and checkpointed).
    keys = standard.select(
        "source_system_name", "line_no", "cell_phone_number", "source_priority", "sim_activation_date", "source_order"
    )
    ranked = rank_within_groups(
        keys, ["cell_phone_number"], survivorship_order(), "rank_in_number", "group_size"
    )
    return ranked.select(
        "source_system_name", "line_no", "cell_phone_number", "rank_in_number", "group_size"
    )


def duplicate_number_conflicts(standard: DataFrame) -> DataFrame:
    """Numbers held by two or more rows, with distinct-value counts per
    attribute (above 1 marks a conflict between rows)."""
    def distinct(c: str) -> Column:
        return F.count_distinct(F.col(c)).cast("int")

    grouped = standard.groupBy("cell_phone_number").agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct("source_system_name").alias("source_count"),
        distinct("first_name").alias("first_name_values"),
        distinct("last_name").alias("last_name_values"),
        distinct("date_of_birth").alias("birth_values"),
        distinct("sim_activation_date").alias("activation_values"),
        distinct("region").alias("region_values"),
    )
    return grouped.where(F.col("row_count") >= 2)


def fold_text(col: Column | str) -> Column:
    """Outer white space removed and letters lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def region_spelling_variants(dimension: DataFrame) -> DataFrame:
    """Every exact region spelling among masters, its folded form and how
    many exact spellings share that folded form. One row per distinct
    spelling, so the window below runs over spellings, not subscribers."""
    per_value = dimension.groupBy("region").agg(F.count(F.lit(1)).alias("masters"))
    folded = per_value.withColumn("folded", fold_text("region"))
    return folded.select(
        "region",
        "folded",
        "masters",
        F.count(F.lit(1)).over(Window.partitionBy("folded")).cast("int").alias("variants_of_folded"),
    )


def region_spelling_pairs(standard: DataFrame) -> DataFrame:
    """How many numbers have both of two region spellings in their feed rows.

    A pair of one spelling with itself counts the numbers having it, and the
    pair of two empty ones all numbers that take part: those with at least two
    rows that name a region. One row per pair of spellings, so the result stays
    small however many subscribers there are."""
    named = standard.select("cell_phone_number", fold_text("region").alias("spelling")).where(
        "cell_phone_number <> '' AND spelling <> ''"
    )
    numbers = named.groupBy("cell_phone_number").agg(
        F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_set("spelling")).alias("spellings")
    )
    from_here = lambda i: F.slice("spellings", i + 1, F.size("spellings"))
    pair = lambda a, b: F.struct(a.alias("region_a"), b.alias("region_b"))
    pairs = F.flatten(F.transform("spellings", lambda a, i: F.transform(from_here(i), lambda b: pair(a, b))))
    everyone = F.array(pair(F.lit(""), F.lit("")))
    taking_part = numbers.where("row_count >= 2").select(F.explode(F.concat(pairs, everyone)).alias("pair"))
    return taking_part.groupBy("pair.region_a", "pair.region_b").agg(F.count(F.lit(1)).alias("numbers"))


def region_alias_suggestions(pairs: DataFrame) -> DataFrame:
    """Spellings that meet on the same numbers, with how much more often than
    chance they do (``lift``), from :func:`region_spelling_pairs`."""
    alone = pairs.where("region_a = region_b")
    a = alone.select("region_a", F.col("numbers").alias("a_numbers"))
    b = alone.select("region_b", F.col("numbers").alias("b_numbers"))
    everyone = pairs.where("region_a = ''").select(F.col("numbers").alias("all_numbers"))  # one row
    lift = F.col("numbers").cast("double") * F.col("all_numbers") / (F.col("a_numbers").cast("double") * F.col("b_numbers"))
    return (
        pairs.where("region_a <> region_b")
        .join(a, "region_a")
        .join(b, "region_b")
        .join(F.broadcast(everyone))
        .select("region_a", "region_b", "a_numbers", "b_numbers", F.col("numbers").alias("shared_numbers"), lift.alias("lift"))
    )


_PERSON = ["_first", "_last"]


def numberless_subscriber_matches(standard: DataFrame) -> DataFrame:
    """Feed rows without a number, with the subscriber they belong to.

    A row matches every standard number that some row holds under the same
    first and last name (outer white space and case ignored) and with the
    same birth date or the same activation date. ``matching_numbers`` counts
    those numbers; ``matched_number`` is the number when there is one only.
    Blank names and missing dates match nothing.

    Rows are never paired with each other. Numbers are counted per name and
    birth date, per name and activation date, and per name and both dates;
    the first two counts less the third is the size of the union, however
    many rows share a name."""
    rows = standard.select(
        "source_system_name",
        "line_no",
        "cell_phone_number",
        F.nullif(fold_text("first_name"), F.lit("")).alias("_first"),
        F.nullif(fold_text("last_name"), F.lit("")).alias("_last"),
        F.col("date_of_birth").alias("_born"),
        F.col("sim_activation_date").alias("_active"),
    )
    named = F.col("_first").isNotNull() & F.col("_last").isNotNull()
    dated = F.col("_born").isNotNull() | F.col("_active").isNotNull()
    usable = named & dated
    numberless = rows.where(F.col("cell_phone_number") == "")

    # One row per name and number; its lists hold distinct calendar dates.
    held = (
        rows.where(usable & is_standard_msisdn(F.col("cell_phone_number")))
        .groupBy(*_PERSON, "cell_phone_number")
        .agg(F.collect_set("_born").alias("births"), F.collect_set("_active").alias("activations"))
    )
    births = held.select(*_PERSON, "cell_phone_number", "activations", F.explode("births").alias("_born"))
    activations = held.select(*_PERSON, "cell_phone_number", F.explode("activations").alias("_active"))
    both = births.select(*_PERSON, "_born", F.explode("activations").alias("_active"))

    number = F.min("cell_phone_number")
    by_birth = births.groupBy(*_PERSON, "_born").agg(F.count(F.lit(1)).alias("n_born"), number.alias("by_birth"))
    by_activation = activations.groupBy(*_PERSON, "_active").agg(
        F.count(F.lit(1)).alias("n_active"), number.alias("by_activation")
    )
    by_both = both.groupBy(*_PERSON, "_born", "_active").agg(F.count(F.lit(1)).alias("n_both"))

    people = numberless.where(usable).select(*_PERSON, "_born", "_active").distinct()
    found = (
        people.join(by_birth, [*_PERSON, "_born"], "left")
        .join(by_activation, [*_PERSON, "_active"], "left")
        .join(by_both, [*_PERSON, "_born", "_active"], "left")
        .select(
            *[F.col(c).alias(f"match{c}") for c in people.columns],
            (
                F.coalesce("n_born", F.lit(0)) + F.coalesce("n_active", F.lit(0)) - F.coalesce("n_both", F.lit(0))
            ).cast("int").alias("matching_numbers"),
            F.coalesce("by_birth", "by_activation").alias("_number"),
        )
    )
    same_person = [F.col(c).eqNullSafe(F.col(f"match{c}")) for c in people.columns]
    matched = numberless.where(usable).join(found, same_person).select(
        "source_system_name",
        "line_no",
        "matching_numbers",
        F.when(F.col("matching_numbers") == 1, F.col("_number")).alias("matched_number"),
    )
    # Rows that cannot match take no part in the joins, where they would
    # all meet in one task.
    hopeless = numberless.where(~usable).select(
        "source_system_name",
        "line_no",
        F.lit(0).alias("matching_numbers"),
        F.lit(None).cast("string").alias("matched_number"),
    )
    return matched.unionByName(hopeless)
