"""Publish copies of the input tables that spell each label in one way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.labels import LABELS, conformed, stored_labels
from cohortwise.plans.releases import read_release, write_release
from cohortwise.sources import Tables


def conform_input_tables(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Publish cleaned accounts, subscriptions and touches, and the list of all stored labels, as one release.

    The release at ``target`` holds ``customers``, ``subscriptions`` and ``marketing_touchpoints`` with the
    columns of the inputs, and ``stored_labels``, which is returned.  Labels there without a known spelling
    are the ones that someone should look at.
    """
    inputs = dict(zip(LABELS, (tables.customers, tables.subscriptions, tables.touchpoints)))
    results = {name: conformed(rows, name, tables.prices) for name, rows in inputs.items()}
    found = [stored_labels(rows, name, tables.prices) for name, rows in inputs.items()]
    write_release(spark, target, results | {"stored_labels": reduce(DataFrame.unionByName, found)}).publish()
    return read_release(spark, target)["stored_labels"]
