"""Looking up values by key when a few keys hold a large share of the rows.

A plain join sends all rows of a key to one task. Here every key with more than
a thousandth of all rows is cut into parts, each joined by a task of its own, and
the looked-up row is repeated once per part. There can be no more than a thousand
such keys, so their list is always small enough to send to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more keys than this are ever split.
SPLIT_KEYS = 1000
# Keys with fewer rows than this are never split.
FEWEST_ROWS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner",
            sizes: DataFrame | None = None) -> DataFrame:
    """``rows`` joined with ``table`` on ``key``, as by ``rows.join(table, key, how)``
    with ``how`` either ``inner`` or ``left``.

    ``sizes(key, n)`` tells how many rows each key has, if that is known; keys it
    leaves out are not split. Without it ``rows`` are read three times and with it
    ``sizes`` twice, so pass stored tables. Rows with a NULL key match nothing."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    if sizes is None:
        total, sizes = rows.count(), rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    else:
        total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    most = max(FEWEST_ROWS, total // SPLIT_KEYS)
    large = F.broadcast(sizes.where(F.col("n") > most).select(
        F.col(key).alias("_key"), F.ceil(F.col("n") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    by_key = lambda df: df.join(large, df[key].eqNullSafe(F.col("_key")), "left")
    dealt = by_key(rows).withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int"))
    repeated = by_key(table).withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_key", "_parts").join(repeated.drop("_key", "_parts"), [key, "_part"], how).drop("_part")
