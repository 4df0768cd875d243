"""Bronze -> silver -> gold: the weekly full refresh.

Order of work and why:

1. Bronze: each raw feed is landed as-is (headers cleaned, ``uniqueid`` in
   file order) in its own table.
2. Silver: the audit table is rebuilt from bronze -- every row with exactly
   one master per number.
3. Gold: the dimension (masters of the audit) and the weekly fact are computed
   and checked -- primary key, foreign key, revenue precision -- and written.
4. The report is exported from the new fact and dimension.

All tables and the report are one publication: they become current together
after the last step. A run that fails a check or stops anywhere leaves all of
them as they were, and the next run leaves exactly what one clean run leaves.
"""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcomart.config import COLUMN_LIMITS, DEFAULT_THRESHOLD, REVENUE_PRECISION, REVENUE_SCALE, FeedSpec
from telcomart.functions.headers import clean_header, clean_headers
from telcomart.operators import quality, reporting, subscribers as subs, usage
from telcomart.operators.sequence import number_by_unique_key
from telcomart.plans.warehouse import Publication, Warehouse, require_empty
from telcomart.schemas import AUDIT_SCHEMA, DIMENSION_SCHEMA, FACT_SCHEMA, bronze_schema, bronze_table
from telcomart.session import checkpoint_dir
from telcomart.sources import delimited
from telcomart.sources.tables import RawTables

log = logging.getLogger("telcomart")

AUDIT, DIMENSION, FACT, REPORT = "audit", "dimension", "fact", "report"


@dataclass
class RunReport:
    """What a job stored, for logs and callers."""

    row_counts: dict[str, int] = field(default_factory=dict)
    notes: list[str] = field(default_factory=list)

    def note(self, message: str) -> None:
        log.info(message)
        self.notes.append(message)

    @contextmanager
    def step(self, name: str):
        """Time one step of a run and note how long it took."""
        start = time.perf_counter()
        yield
        self.note(f"{name}: {time.perf_counter() - start:.1f}s")


def cleaned_spec(spec: FeedSpec) -> FeedSpec:
    """The spec with column names as they are after header cleaning."""
    return FeedSpec(
        name=spec.name,
        table=spec.table,
        priority=spec.priority,
        columns={k: clean_header(v) if v else None for k, v in spec.columns.items()},
        order_col=clean_header(spec.order_col),
    )


# -- bronze --------------------------------------------------------------------

def bronze_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """A feed as landed: cleaned headers, ``uniqueid`` 1..n in file order."""
    cleaned = clean_headers(raw, spec.table)
    order_col = clean_header(spec.order_col)
    numbered = number_by_unique_key(cleaned, order_col, "uniqueid", keys_from=cleaned.select(order_col))
    return numbered.select(
        "uniqueid",
        *[F.col(c).cast("bigint" if c == order_col else "string").alias(c) for c in cleaned.columns],
    )


def stage_feeds(tables: RawTables, wh: Warehouse | Publication, report: RunReport | None = None) -> RunReport:
    """Land every feed in its bronze table, replacing earlier contents."""
    report = report or RunReport()
    for spec in tables.feeds:
        # Landing does no per-row parsing, so the scan is written as it splits.
        wh.overwrite(bronze_table(spec), bronze_rows(spec, tables.table(spec.table)))
        n = wh.rows(bronze_table(spec))
        report.row_counts[bronze_table(spec)] = n
        report.note(f"bronze {spec.name}: {n} rows")
    return report


def bronze_frames(tables: RawTables, wh: Warehouse | Publication) -> list[tuple[FeedSpec, DataFrame]]:
    """Stored bronze tables with specs naming their cleaned columns."""
    return [(cleaned_spec(spec), wh.read(bronze_table(spec))) for spec in tables.feeds]


def staged_view(frames: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Bronze rows in the common raw layout (``raw_*`` columns)."""
    parts = [subs.raw_feed_rows(df, spec, i, extra=("uniqueid",)) for i, (spec, df) in enumerate(frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*subs.STAGED_COLUMNS)


# -- silver --------------------------------------------------------------------

def build_audit(frames: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """The audit table from feed frames (raw tables or stored bronze)."""
    return subs.master_audit(subs.standardize_subscribers(frames))


def store_audit(frames, wh: Warehouse | Publication, report: RunReport) -> DataFrame:
    """Replace the stored audit table; note rows and masters per source."""
    stored = wh.overwrite(AUDIT, build_audit(frames))
    per_source = stored.groupBy("source_system_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_master_record").alias("masters")
    )
    for r in per_source.collect():
        report.note(f"audit {r.source_system_name}: {r.rows} rows, {r.masters} masters")
    report.row_counts[AUDIT] = wh.rows(AUDIT)
    return stored


# -- gold ----------------------------------------------------------------------

def checked_dimension(dimension: DataFrame, report: RunReport, materialize: bool = True) -> DataFrame:
    """The dimension checked: the key is unique and not null; masters over
    text limits are reported. It is checkpointed first unless it is already
    cheap to read (``materialize=False``, e.g. a filter over a stored
    table), since the checks, the fact join and the write all read it."""
    dim = dimension
    if materialize:
        checkpoint_dir(dimension.sparkSession)
        dim = dimension.checkpoint(eager=True)
    require_empty("dimension primary key", quality.duplicate_or_null_keys(dim, "cell_phone_number", DIMENSION))
    over = quality.text_limit_violations(
        dim, DIMENSION, F.col("cell_phone_number"), COLUMN_LIMITS[DIMENSION]
    ).count()
    if over:
        report.note(f"dimension: {over} value(s) over their column limits")
    return dim


def wide_fact(tables: RawTables, dimension: DataFrame, threshold=DEFAULT_THRESHOLD, exports=None) -> DataFrame:
    """Fact rows numbered 1..N, revenue rounded but not yet narrowed.

    Stops on a repeated or null event type id: it would repeat or lose usage."""
    lookup = tables.lookup()
    require_empty("event type key", quality.duplicate_or_null_keys(lookup, "type_id", tables.lookup_table))
    frames = tables.export_frames() if exports is None else exports
    events = usage.clean_usage_events(usage.usage_event_union(frames), lookup)
    qualifying = usage.qualifying_weeks(usage.weekly_usage_totals(events), threshold)
    rows = usage.qualifying_with_masters(qualifying, dimension).drop("first_name", "last_name")
    return usage.number_fact(rows)


def checked_fact(wide: DataFrame, dimension: DataFrame) -> DataFrame:
    """The fact checked: every number is in the dimension and revenue fits
    the stored precision. Returns the stored layout.

    ``wide`` should be materialised (as :func:`wide_fact`'s numbering is, by
    its checkpoint), since the checks and the write each read it."""
    fact = wide
    require_empty("fact foreign key", quality.missing_foreign_keys(fact, dimension))
    require_empty(
        "fact revenue precision",
        quality.precision_violations(
            fact, FACT, F.col("fact_id"), "total_revenue", REVENUE_PRECISION, REVENUE_SCALE
        ),
    )
    return usage.stored_fact(fact)


def store_report(
    fact: DataFrame, dimension: DataFrame, path: str, report: RunReport, partition_by_week: bool = False
) -> bool:
    """Export the weekly report; returns False (and writes nothing) when it
    is empty, keeping any earlier export."""
    rows = materialize(reporting.weekly_report(fact, dimension))
    if rows.isEmpty():
        report.note(EMPTY_REPORT)
        return False
    export_report(rows, path, partition_by_week)
    return True


def publish_report(
    rows: DataFrame, wh: Publication, report: RunReport, name: str = REPORT, partition_by_week: bool = False
) -> int:
    """Export report rows as part of a publication and return how many there
    are. Without any, the earlier export stays."""
    rows = materialize(rows)
    if rows.isEmpty():
        report.note(EMPTY_REPORT)
        return 0
    slot = wh.new_folder(name)
    n = export_report(rows, f"{wh.root}/{name}/{slot}", partition_by_week)
    wh.add_export(name, slot, n)
    return n


EMPTY_REPORT = "report is empty: export skipped, earlier export kept"


# -- report export -------------------------------------------------------------

def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so the emptiness check, the range sampling of the
    export and the write all read one computed copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


REPORT_FILE_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in reporting.REPORT_HEADERS])

# CSV settings shared by export and read-back: nulls are written as
# nothing and empty text as "", so both survive a round trip; values keep their blanks;
# quoted line breaks are read back whole.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def export_report(rows: DataFrame, path: str, partition_by_week: bool = False) -> int:
    """Write report rows as CSV with a header row, replacing the previous
    export in this folder, and return how many there are.

    Rows are range-partitioned on the report order and sorted within each
    task, so reading the part files in name order gives the report order
    without funnelling the report through one task. With
    ``partition_by_week`` each reporting week gets its own sub-folder and
    the sort leads with the week so the writer needs no extra sort."""
    order, counted = reporting.report_order(), Observation()
    ranged = rows.repartitionByRange(*order)
    out = ranged.select(
        *[F.col(c).alias(h) for c, h in zip(reporting.REPORT_COLUMNS, reporting.REPORT_HEADERS)],
        *([F.to_date(F.col("reporting_date"), "yyyyMMdd").alias("week")] if partition_by_week else []),
    )
    if partition_by_week:
        out = out.sortWithinPartitions(
            F.col("week"), F.col("Total_Revenue").desc(), F.col("Cell_Phone_Number").asc()
        )
        writer = _counted(out, counted).write.mode("overwrite").partitionBy("week")
    else:
        out = out.sortWithinPartitions(
            F.col("Reporting Date").desc(), F.col("Total_Revenue").desc(), F.col("Cell_Phone_Number").asc()
        )
        writer = _counted(out, counted).write.mode("overwrite")
    # Weeks that no longer have rows must go, whatever the session prefers.
    writer.option("partitionOverwriteMode", "static").options(**CSV_OPTIONS).csv(path)
    return counted.get["rows"]


def _counted(rows: DataFrame, counted: Observation) -> DataFrame:
    return rows.observe(counted, F.count(F.lit(1)).alias("rows"))


def read_report_export(spark: SparkSession, path: str, partitioned: bool = False) -> DataFrame:
    """An exported report read back into the report's typed columns (plus
    ``week`` for a partitioned export)."""
    schema = REPORT_FILE_SCHEMA
    if partitioned:
        schema = T.StructType(schema.fields + [T.StructField("week", T.DateType())])
    # What is empty without quotes reads as this mark, which no text holds.
    options = dict(CSV_OPTIONS, nullValue="\x00", emptyValue="", multiLine="true")
    raw = spark.read.schema(schema).options(**options).csv(path)
    typed = [
        F.col(f"`{h}`").cast(t).alias(c)
        for c, h, t in zip(
            reporting.REPORT_COLUMNS,
            reporting.REPORT_HEADERS,
            ["string"] * 7 + ["decimal(10,2)", "int", "int"],
        )
    ]
    return raw.select(*(["week"] if partitioned else []), *typed)


def empty_report(spark: SparkSession, partitioned: bool = False) -> DataFrame:
    fields = [T.StructField(c, T.StringType()) for c in reporting.REPORT_COLUMNS[:7]] + [
        T.StructField("total_revenue", T.DecimalType(10, 2)),
        T.StructField("total_sms_count", T.IntegerType()),
        T.StructField("total_call_count", T.IntegerType()),
    ]
    if partitioned:
        fields = [T.StructField("week", T.DateType())] + fields
    return spark.createDataFrame([], T.StructType(fields))


# -- the whole run -------------------------------------------------------------

def full_refresh(tables: RawTables, wh: Warehouse, threshold=DEFAULT_THRESHOLD) -> RunReport:
    """Rebuild bronze, audit, dimension, fact and report from the raw
    tables; see the module doc for the order and the guarantees."""
    report = RunReport()
    with wh.publication() as new:
        with report.step("bronze"):
            stage_feeds(tables, new, report)
        with report.step("audit"):
            audit = store_audit(bronze_frames(tables, new), new, report)
        with report.step("dimension checks"):
            dim = checked_dimension(subs.masters_from_audit(audit), report, materialize=False)
        with report.step("fact checks"):
            fact = checked_fact(wide_fact(tables, dim, threshold), dim)
        with report.step("gold"):
            stored_dim, stored_fact = new.overwrite(DIMENSION, dim), new.overwrite(FACT, fact)
            report.row_counts |= {DIMENSION: new.rows(DIMENSION), FACT: new.rows(FACT)}
        with report.step("report"):
            report.row_counts[REPORT] = publish_report(reporting.weekly_report(stored_fact, stored_dim), new, report)
    return report


def warehouse_schemas(tables: RawTables) -> dict[str, T.StructType]:
    """Declared layouts of the six warehouse tables."""
    schemas = {}
    for spec, df in tables.feed_frames():
        schemas[bronze_table(spec)] = bronze_schema(clean_headers(df, spec.table).schema)
    schemas[AUDIT] = AUDIT_SCHEMA
    schemas[DIMENSION] = DIMENSION_SCHEMA
    schemas[FACT] = FACT_SCHEMA
    return schemas


# -- landing from text files -----------------------------------------------------

def land_feed_files(spark: SparkSession, feeds, paths: dict, wh: Warehouse, report: RunReport | None = None) -> DataFrame:
    """Read each feed's delimited files (``paths``: feed name -> path or
    glob), store them as bronze tables (``uniqueid`` = ``line_no`` = file
    position, then the file's columns) and return the landed rows in the
    staged layout."""
    report = report or RunReport()
    parts = []
    for i, spec in enumerate(feeds):
        rows = delimited.read_feed_files(spark, paths[spec.name])
        cleaned = clean_headers(rows, spec.table)
        bronze = cleaned.select(F.col("line_no").alias("uniqueid"), *cleaned.columns)
        stored = wh.overwrite(bronze_table(spec), bronze)
        report.row_counts[bronze_table(spec)] = wh.rows(bronze_table(spec))
        report.note(f"bronze {spec.name} from files: {report.row_counts[bronze_table(spec)]} rows")
        parts.append(delimited.landed_feed(spec, stored.drop("uniqueid"), i))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*subs.STAGED_COLUMNS)


def land_text_file(spark: SparkSession, path: str, wh: Warehouse, table: str) -> DataFrame:
    """Store a delimited text file (or a folder of them) as a table, every
    value as written, with each record's ``position``; returns the table."""
    rows = delimited.read_feed_files(spark, path)
    return wh.overwrite(table, rows.withColumnRenamed("line_no", "position"))
