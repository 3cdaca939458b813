"""Remove boilerplate lines: lines that many different sites carry.

The spread of a line is its number of distinct sites.  HyperLogLog sketches per line merge in ordinary
aggregation, so a line on a billion pages costs each task one small sketch.  Lines whose estimate is
close to the threshold are counted exactly before anything is removed.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(docs: DataFrame, min_sites: int, site_col: str = "source", text_col: str = "text", sketch_bits: int = 12, margin: float = 0.1) -> DataFrame:
    """(line_key): lines, trimmed, that occur on at least ``min_sites`` distinct sites.

    ``margin`` is the relative distance from the threshold within which lines are counted exactly; the
    default is six standard errors of a sketch of ``sketch_bits``.  Blank lines and rows without a site
    don't count.
    """
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    lines = lines.where("site IS NOT NULL AND trim(line) <> ''").select("site", _line_key(F.col("line")).alias("line_key"))
    reach = lines.groupBy("line_key").agg(F.hll_sketch_agg("site", sketch_bits).alias("sketch")).select("line_key", F.hll_sketch_estimate("sketch").alias("sites"))
    slack = max(1, round(min_sites * margin))
    reach = reach.where(F.col("sites") >= min_sites - slack)
    near = reach.where(F.col("sites") <= min_sites + slack).select("line_key")
    exact = lines.join(near, "line_key").distinct().groupBy("line_key").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return reach.where(F.col("sites") > min_sites + slack).select("line_key").union(exact.select("line_key"))


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` without boilerplate lines, plus ``n_lines`` and ``n_removed`` per document.

    A text that itself occurs on ``min_sites`` sites spreads all its lines by being copied.  It loses only
    those that are as widespread without such texts; choosing among copies is a task for near-duplicate
    removal.  Every other text loses all its boilerplate lines, and is empty when it has no others.  The
    order and the white space of the lines that stay are kept.

    Null texts stay null with no lines; an empty text has one empty line.  Repeated rows are cleaned
    alike.  Existing columns ``n_lines`` and ``n_removed`` are replaced.
    """
    work = WorkTables(docs.sparkSession, "line-dedup")
    text_key = F.xxhash64(text_col)
    lines = docs.select(text_key.alias("text_key"), F.col(site_col).cast("string").alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    lines = lines.select("text_key", "site", _line_key(F.col("line")).alias("line_key"))
    carried = work.save(lines.join(spread_lines(docs, min_sites, site_col, text_col), "line_key").distinct(), "carried")
    # All lines of a text on that many sites are among the carried ones, so its sites can be counted there.
    copied = carried.groupBy("text_key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites).select("text_key")
    apart = carried.join(copied, "text_key", "left_anti").groupBy("line_key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites).select("line_key")
    pairs = carried.select("text_key", "line_key")
    gone = pairs.join(copied, "text_key", "left_anti").unionByName(pairs.join(copied, "text_key", "left_semi").join(apart, "line_key", "left_semi"))
    found = gone.groupBy("text_key").agg(F.collect_set("line_key").alias("spread")).withColumnRenamed("text_key", "found_key")

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), text_key.alias("text_key")).join(found, F.col("text_key") == F.col("found_key"), "left")
    split = F.split("text", "\n")
    rows = rows.withColumn("kept", F.when(F.col("spread").isNotNull(), F.filter(split, lambda line: ~F.array_contains("spread", _line_key(line)))))
    return rows.select(
        *[F.coalesce(F.array_join("kept", "\n"), "text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.when(F.col("kept").isNotNull(), F.size(split) - F.size("kept")).otherwise(0).cast("long").alias("n_removed"),
    )
