"""One spelling per label: match stored labels with known ones, whatever their case and outer white space."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.sources.schemas import KEYS
from cohortwise.sources.tables import unique_rows

CHANNELS = ("Paid Search", "Paid Social", "Content", "Referral", "Outbound", "Webinar", "Partner", "Trade Show")
INDUSTRIES = ("Software", "Healthcare", "Finance", "Retail", "Manufacturing", "Education", "Logistics", "Media")
CHANGE_TYPES = ("new", "upgrade", "downgrade", "cancellation")

#: Label columns of each table with their known labels; those of ``None`` are in the price list.
LABELS = {
    "customers": {"plan_tier": None, "industry": INDUSTRIES},
    "subscriptions": {"plan_tier": None, "event_type": CHANGE_TYPES},
    "marketing_touchpoints": {"channel": CHANNELS},
}

#: The characters that Unicode counts as white space.
WHITE_SPACE = (
    "\t\n\v\f\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def label_key(label: Column) -> Column:
    """What spellings of one label have in common: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(label, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def known_label(label: Column, known: Iterable[str]) -> Column:
    """The one of ``known`` that ``label`` spells, null if there is none."""
    spellings = [column for name in known for column in (label_key(F.lit(name)), F.lit(name))]
    return F.try_element_at(F.create_map(*spellings), label_key(label))


def _with_matches(rows: DataFrame, table: str, prices: DataFrame) -> DataFrame:
    """Add ``known_<column>`` for each label column of ``table``.

    Spark broadcasts the price list if it is small, and splits frequent tiers if it isn't.
    """
    for column, known in LABELS[table].items():
        if known:
            rows = rows.withColumn(f"known_{column}", known_label(F.col(column), known))
        else:
            tiers = prices.groupBy(label_key(F.col("plan_tier")).alias("tier_key")).agg(F.min("plan_tier").alias(f"known_{column}"))
            rows = rows.join(tiers, label_key(F.col(column)) == F.col("tier_key"), "left").drop("tier_key")
    return rows


def conformed(rows: DataFrame, table: str, prices: DataFrame) -> DataFrame:
    """``rows`` of ``table``, each key once, with known labels in their known spelling.

    Labels without a match, and all other columns, stay as stored.
    """
    matched = _with_matches(unique_rows(rows, table), table, prices)
    return matched.select(*[F.coalesce(f"known_{c}", c).alias(c) if c in LABELS[table] else c for c in rows.columns])


def stored_labels(rows: DataFrame, table: str, prices: DataFrame) -> DataFrame:
    """Every label stored in ``table``, null included, with its known spelling and the number of keys that hold it.

    Only keys and labels are read.  Rows are counted by combinations of labels first, so each of them
    is shuffled once however many label columns there are.
    """
    columns = list(LABELS[table])
    combinations = unique_rows(rows.select(KEYS[table], *columns), table).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_label"), F.col(f"known_{c}").alias("known_label"))
        for c in columns
    ]
    return (
        _with_matches(combinations, table, prices)
        .select(F.explode(F.array(*cells)).alias("label"), "n")
        .groupBy(F.lit(table).alias("table_name"), "label.column_name", "label.stored_label", "label.known_label")
        .agg(F.sum("n").alias("row_count"))
    )
