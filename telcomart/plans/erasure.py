"""Erasing subscribers from everything a warehouse stores.

Rows are found by their standard number, however a table writes it. All tables
and the report are replaced in one publication; then the folders of earlier
versions are emptied. A run that stopped is completed by the next one, which
finds nothing left to erase and empties what is left of earlier versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcomart.config import FeedSpec
from telcomart.functions.phone import normalize_msisdn
from telcomart.plans import refresh
from telcomart.plans.warehouse import Warehouse
from telcomart.schemas import bronze_table


def _without(rows: DataFrame, number: str, requests: DataFrame) -> DataFrame:
    """``rows`` but for those of a requested number.

    Rows without a number, of which there can be very many, match nobody: they
    get keys of their own, so that they do not meet in one task."""
    standard = normalize_msisdn(f"`{number}`")
    own = F.concat(F.lit("none "), F.xxhash64(*[f"`{c}`" for c in rows.columns]).cast("string"))
    key: Column = F.when(standard == "", own).otherwise(F.coalesce(standard, own))
    asked = requests.select(F.col("cell_phone_number").alias("_key"))
    return rows.withColumn("_key", key).join(asked, "_key", "left_anti").drop("_key")


def erase_subscribers(wh: Warehouse, requests: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Remove every stored row of the numbers in ``requests``
    (``cell_phone_number``, ten digits) and return, per table, the rows before,
    erased and after. All other rows keep their values, ids included.

    Checkpoint files are not part of a warehouse: let Spark clean them
    (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    numbers = {bronze_table(spec): refresh.cleaned_spec(spec).source("cell_phone_number") for spec in feeds}
    numbers |= {refresh.AUDIT: "cell_phone_number", refresh.DIMENSION: "cell_phone_number"}
    numbers |= {refresh.FACT: "cell_phone_number_fk"}
    # Requests are often taken from the tables that are about to change.
    asked = refresh.materialize(requests.where(F.length("cell_phone_number") == 10).select("cell_phone_number").distinct())
    now = wh.snapshot()
    before = {table: now.read(table).count() for table in numbers}
    with wh.publication() as new:
        for table, number in numbers.items():
            new.overwrite(table, _without(now.read(table), number, asked))
        if refresh.REPORT in now.manifest.tables:
            report = refresh.read_report_export(wh.spark, now.path(refresh.REPORT))
            before[refresh.REPORT] = report.count()
            slot = new.new_folder(refresh.REPORT)
            left = refresh.materialize(_without(report, "cell_phone_number", asked))
            rows = refresh.export_report(left, f"{wh.root}/{refresh.REPORT}/{slot}")
            new.add_export(refresh.REPORT, slot, rows)
    wh.forget_earlier_rows()
    stored = wh.snapshot()
    after = {table: stored.read(table).count() for table in numbers}
    if refresh.REPORT in before:
        after[refresh.REPORT] = refresh.read_report_export(wh.spark, stored.path(refresh.REPORT)).count()
    rows = [(table, n, n - after[table], after[table]) for table, n in before.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
