"""Copy the star schema into an external relational database over JDBC.

The fact is emptied first, since its numbers refer to the dimension; then the
dimension is loaded, and the fact last.
Each table is emptied and reloaded (``truncate`` keeps the database's own
table definition and keys); when the table does not exist yet it is created
with the declared text lengths and revenue precision. Key and limit checks
run first, because a strict database would reject over-long values mid-load.
Writes run in parallel from the executors, ``batchsize`` rows per statement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.config import COLUMN_LIMITS, REVENUE_PRECISION, REVENUE_SCALE
from telcomart.operators import quality
from telcomart.plans.warehouse import require_empty

DIMENSION_COLUMN_TYPES = ", ".join(
    f"{c} VARCHAR({n})" for c, n in COLUMN_LIMITS["dimension"].items()
)
FACT_COLUMN_TYPES = ", ".join(
    [f"{c} VARCHAR({n})" for c, n in COLUMN_LIMITS["fact"].items()]
    + [f"total_revenue DECIMAL({REVENUE_PRECISION},{REVENUE_SCALE})"]
)


def _write(df: DataFrame, url: str, table: str, column_types: str, properties: Mapping[str, str]) -> None:
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("createTableColumnTypes", column_types)
        .option("batchsize", "10000")
        .options(**properties)
        .mode("overwrite")
        .save()
    )


def check_star_schema(dimension: DataFrame, fact: DataFrame) -> None:
    """Raise before loading when keys or declared limits would be violated."""
    require_empty("dimension primary key", quality.duplicate_or_null_keys(dimension, "cell_phone_number", "dimension"))
    require_empty("fact foreign key", quality.missing_foreign_keys(fact, dimension))
    require_empty(
        "dimension column limits",
        quality.text_limit_violations(dimension, "dimension", F.col("cell_phone_number"), COLUMN_LIMITS["dimension"]),
    )
    require_empty(
        "fact column limits",
        quality.text_limit_violations(fact, "fact", F.col("fact_id"), COLUMN_LIMITS["fact"]),
    )
    require_empty(
        "fact revenue precision",
        quality.precision_violations(fact, "fact", F.col("fact_id"), "total_revenue", REVENUE_PRECISION, REVENUE_SCALE),
    )


def export_star_schema(
    dimension: DataFrame,
    fact: DataFrame,
    url: str,
    properties: Mapping[str, str],
    dimension_table: str = "dimension",
    fact_table: str = "fact",
) -> None:
    """Check, then load the dimension and the fact into the database."""
    check_star_schema(dimension, fact)
    _write(fact.limit(0), url, fact_table, FACT_COLUMN_TYPES, properties)
    _write(dimension, url, dimension_table, DIMENSION_COLUMN_TYPES, properties)
    _write(fact, url, fact_table, FACT_COLUMN_TYPES, properties)


def read_back_keys(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    dimension_table: str = "dimension",
    fact_table: str = "fact",
) -> DataFrame:
    """The stored rows' keys: the dimension's number, and the fact's number
    and reporting date as ``yyyyMMdd`` joined by ``:``."""
    def table(name: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", url).option("dbtable", name).options(**properties).load()

    dim = table(dimension_table).select(F.lit("dimension").alias("table_name"), F.col("cell_phone_number").alias("row_key"))
    fact = table(fact_table).select(
        F.lit("fact").alias("table_name"),
        F.concat_ws(":", F.col("cell_phone_number_fk"), F.date_format("reporting_date", "yyyyMMdd")).alias("row_key"),
    )
    return dim.unionByName(fact)
