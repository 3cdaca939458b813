"""Readers for the input tables and key-based de-duplication.

Tables are Parquet datasets named after the table (``customers.parquet`` and so
on) under one folder.  Reading goes through the declared schema so that every
operator sees the same types whatever the writer produced; a missing column or
a type the declared one cannot be read as fails at analysis time.

The event tables may hold exact copies of a row (same key, same values).  The
``unique_*`` helpers keep one row per key.  Spark plans them as a hash
aggregate over the key and the needed columns with a map-side partial step, so
copies that arrive together collapse before the shuffle, and the shuffle is
spread by key, never by account: a hot account cannot skew it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.schemas import KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Fail unless ``df`` carries every declared column of ``name`` with its type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, strict: bool = True) -> DataFrame:
    """Read one input table with its declared column order and types.

    With ``strict`` the stored schema must already match; otherwise the stored
    columns are cast to the declared types (for example a boolean churn flag).
    """
    df = spark.read.parquet(table_path(base, name))
    if strict:
        check_schema(df, name)
        return df.select(*[f.name for f in SCHEMAS[name].fields])
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )


@dataclass(frozen=True)
class Tables:
    """The five inputs of the analyses, as lazily read DataFrames."""

    customers: DataFrame
    subscriptions: DataFrame
    touchpoints: DataFrame
    revenue: DataFrame
    prices: DataFrame


def read_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(
        customers=read_table(spark, base, "customers"),
        subscriptions=read_table(spark, base, "subscriptions"),
        touchpoints=read_table(spark, base, "marketing_touchpoints"),
        revenue=read_table(spark, base, "revenue_events"),
        prices=read_table(spark, base, "plan_prices"),
    )


def unique_rows(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """One row per key of ``table`` holding the key and ``columns`` (all columns if none given).

    Rows repeating a key are copies, so a ``distinct`` over the key and the
    needed columns is the same as keeping one row per key.  It plans as a hash
    aggregate over exactly those columns: the scan reads only them, and the
    map-side partial step drops copies before the shuffle.
    """
    key = KEYS[table]
    cols = [key, *[c for c in columns if c != key]] if columns else df.columns
    return df.select(*cols).distinct()


def unique_touches(touchpoints: DataFrame, *columns: str) -> DataFrame:
    return unique_rows(touchpoints, "marketing_touchpoints", *columns)


def unique_payments(revenue: DataFrame, *columns: str) -> DataFrame:
    return unique_rows(revenue, "revenue_events", *columns)


def unique_changes(subscriptions: DataFrame, *columns: str) -> DataFrame:
    return unique_rows(subscriptions, "subscriptions", *columns)


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_catalog_tables(spark: SparkSession, database: str | None = None) -> Tables:
    """The five inputs from catalog tables or views named after them, cast to the declared types.

    ``database`` qualifies the names; without it the session's current
    database and its temporary views are searched.
    """

    def table(name: str) -> DataFrame:
        return _typed(spark.table(f"{database}.{name}" if database else name), name)

    return Tables(
        customers=table("customers"),
        subscriptions=table("subscriptions"),
        touchpoints=table("marketing_touchpoints"),
        revenue=table("revenue_events"),
        prices=table("plan_prices"),
    )


def write_tables(tables: Tables, target: str, mode: str = "append") -> None:
    """Write the five inputs as Parquet tables under ``target`` with the declared column types."""
    parts = {
        "customers": tables.customers,
        "subscriptions": tables.subscriptions,
        "marketing_touchpoints": tables.touchpoints,
        "revenue_events": tables.revenue,
        "plan_prices": tables.prices,
    }
    for name, df in parts.items():
        _typed(df, name).write.mode(mode).parquet(table_path(target, name))
