"""Numbering all rows of a frame in a global order without one task holding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, order: list[Column], name: str, totals: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with a column ``name`` that counts 1, 2, ... in the given order.
    ``totals`` maps names of further columns to those whose running totals they get.

    Rows are sorted by range and stored once. Each row's place within its
    partition is then added to the number of rows in the partitions before; only
    those partition sizes, one row each, are summed in a single task."""
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    out = placed.withColumn("_part", part).join(starts, "_part").withColumn(name, F.col("_start") + within + 1)
    if totals:
        sums = placed.groupBy(part.alias("_part")).agg(*[F.sum(c).alias(f"_{t}") for t, c in totals.items()])
        sums = sums.select("_part", *[F.coalesce(F.sum(f"_{t}").over(before), F.lit(0)).alias(f"_{t}") for t in totals])
        up_to_here = Window.partitionBy("_part").orderBy("_at")
        out = out.join(sums, "_part").withColumns({t: F.col(f"_{t}") + F.sum(c).over(up_to_here) for t, c in totals.items()})
    return out.drop("_at", "_part", "_start", *[f"_{t}" for t in totals or ()])
