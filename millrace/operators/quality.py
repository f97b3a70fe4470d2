"""Data-quality assertions: column tests, load checks and schema drift.

Each column test has two forms: a DataFrame of offending rows (none means pass) and a
failure count. ``run_assertions`` computes every not_null and accepted_values count of
a model in one aggregate pass, plus one combining aggregate per unique test, and
returns one row per assertion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Assertion:
    test: str            # not_null, unique or accepted_values
    column: str
    values: tuple = ()   # accepted values


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring on two or more rows, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")))


def run_assertions(df: DataFrame, model: str, assertions: Sequence[Assertion]) -> DataFrame:
    """(model, test, column_name, failures) per assertion.

    failures: NULL rows for not_null; distinct non-NULL values occurring twice or more
    for unique; distinct non-NULL values outside the list for accepted_values.
    """
    single_pass = [a for a in assertions if a.test in ("not_null", "accepted_values")]
    parts = []
    if single_pass:
        exprs = []
        for i, a in enumerate(single_pass):
            c = F.col(a.column)
            if a.test == "not_null":
                exprs.append(F.count_if(c.isNull()).alias(f"a{i}"))
            else:
                exprs.append(F.count_distinct(F.when(~c.isin(*a.values), c)).alias(f"a{i}"))
        counts = df.agg(*exprs)
        stacked = F.array(*[F.struct(F.lit(a.test).alias("test"), F.lit(a.column).alias("column_name"),
                                     F.col(f"a{i}").cast("bigint").alias("failures"))
                            for i, a in enumerate(single_pass)])
        parts.append(counts.select(F.inline(stacked)))
    for a in assertions:
        if a.test == "unique":
            parts.append(unique(df, a.column).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit("unique").alias("test"), F.lit(a.column).alias("column_name"),
                                 "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model).alias("model"), "test", "column_name", "failures")


def check_load(counts: DataFrame, min_rows: int = 1) -> DataFrame:
    """From (table_name, row_count): emptiness and the minimum-row check per table."""
    return counts.select("table_name", "row_count",
                         (F.col("row_count") == 0).alias("is_empty"),
                         (F.col("row_count") >= min_rows).alias("passed"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_columns(spark: SparkSession, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """(table_name, column_name lower-cased, data_type) rows describing table schemas."""
    rows = [(table, f.name.lower(), f.dataType.simpleString())
            for table, schema in schemas.items() for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def schema_drift(declared: DataFrame, actual: DataFrame) -> DataFrame:
    """Added, removed and retyped columns between two (table_name, column_name, data_type)
    descriptions."""
    d = declared.select("table_name", "column_name", F.col("data_type").alias("declared_type"))
    a = actual.select("table_name", "column_name", F.col("data_type").alias("actual_type"))
    joined = d.join(a, ["table_name", "column_name"], "full_outer")
    change = (F.when(F.col("declared_type").isNull(), "added")
              .when(F.col("actual_type").isNull(), "removed")
              .when(F.col("declared_type") != F.col("actual_type"), "retyped"))
    return (joined.select("table_name", "column_name", change.alias("change"),
                          "declared_type", "actual_type")
            .where(F.col("change").isNotNull()))
