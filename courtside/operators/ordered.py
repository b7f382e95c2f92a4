"""Ordered computations that stay balanced when one key holds most of the rows.

A window partitioned by player or game sends each key's rows to one task, so a hot key
becomes one huge task.  These operators never group by the key to order it.  Instead they
give every row its position in one total order (``global_order``): a range partitioning on
the full sort key spreads even a single hot key over many partitions, each partition is
sorted and numbered locally, and per-partition offsets (one row per partition, so their
size is bounded by the partition count) turn local numbers into global positions.
Neighbours are then found by equi-joins on positions, which are unique and therefore evenly
spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its lower 33 bits


def global_order(df: DataFrame, keys: Sequence[str], position: str = "_g",
                 partitions: int | None = None) -> DataFrame:
    """``df`` with ``position``: the row's 0-based place in the order of ``keys``.

    ``keys`` must order the rows totally (end with a unique column); nulls sort first.  The
    numbered rows are written once to the shared folder, so every later use sees the same
    numbering and a lost executor recomputes from the written table.
    """
    spark = df.sparkSession
    # Without a fixed count adaptive execution may merge small range partitions; it merges
    # only neighbours, so the partitions stay in key order.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = ranged.select("*", F.shiftright(mid, _LOCAL_BITS).alias("_pid"),
                             (mid.bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_i"))
    numbered = cut_lineage(spark, numbered, "ordered")
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_i")).alias(position))


def same_group(left: Sequence[F.Column], right: Sequence[F.Column]) -> F.Column:
    """Null-safe equality of two lists of group columns."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def with_neighbour(ordered: DataFrame, group: Sequence[str], columns: Sequence[str],
                   offset: int, prefix: str, position: str = "_g") -> DataFrame:
    """Add the ``columns`` of the row ``offset`` places away in the order, when it belongs
    to the same group (else null), as ``<prefix><column>``, plus ``<prefix>found``."""
    other = ordered.select((F.col(position) - offset).alias("_t"),
                           *[F.col(g).alias(f"_ng_{g}") for g in group],
                           *[F.col(c).alias(prefix + c) for c in columns])
    joined = ordered.join(other, ordered[position] == other["_t"], "left")
    found = same_group([ordered[g] for g in group], [other[f"_ng_{g}"] for g in group]) \
        & other["_t"].isNotNull()
    return joined.select(
        *[ordered[c] for c in ordered.columns],
        *[F.when(found, other[prefix + c]).alias(prefix + c) for c in columns],
        found.alias(prefix + "found"))


def sums_before(ordered: DataFrame, values: Sequence[str], position: str = "_g",
                block: int = 1_000_000) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over all rows at earlier positions.

    Positions are cut into blocks of ``block`` consecutive rows; a running sum inside each
    block (a window over at most ``block`` rows) plus the totals of all earlier blocks (one
    row per block, broadcast) gives the prefix, so no window ever spans a whole key.
    """
    blk = F.floor(F.col(position) / block).alias("_b")
    totals = ordered.groupBy(blk).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}")
                                    for v in values])
    inside = Window.partitionBy("_b").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    with_blocks = ordered.withColumn("_b", blk).join(F.broadcast(offsets), "_b")
    return with_blocks.select(
        *[F.col(c) for c in ordered.columns],
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"{v}_before")
          for v in values])


def carry_forward(ordered: DataFrame, value: str, position: str = "_g", block: int = 1_000_000) -> DataFrame:
    """Add ``<value>_last``: the last ``value`` that is not null at or before each row.

    As in ``sums_before``, a window spans one block of positions, and the last value of all
    earlier blocks comes from a table of one row per block.
    """
    blk = F.floor(F.col(position) / block).alias("_b")
    known = F.when(F.col(value).isNotNull(), F.col(position))
    ends = ordered.groupBy(blk).agg(F.max_by(value, known).alias("_end"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("_b", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy("_b").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("_before"))
    return ordered.withColumn("_b", blk).join(F.broadcast(offsets), "_b") \
        .select(*ordered.columns, last.alias(f"{value}_last"))


def group_starts(ordered: DataFrame, group: Sequence[str], columns: Sequence[str] = (),
                 position: str = "_g") -> DataFrame:
    """Per group, the position of its first row (and that row's ``columns``)."""
    first = F.min_by(F.struct(F.col(position).alias("_start"), *[F.col(c).alias(f"_start_{c}") for c in columns]),
                     F.col(position))
    return ordered.groupBy(*group).agg(first.alias("_s")).select(*group, "_s.*")


# A key with more rows than this is hot: its rows go through the ordered path.  A group of
# this size still sorts comfortably inside one task.
HOT_KEY_ROWS = 1_000_000


def split_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS):
    """Split ``df`` into (rows of ordinary keys, rows of hot keys or None).

    Keys are counted with a partial aggregation; the hot ones number at most
    rows / threshold, which bounds the broadcast list.  Keys match null-safely, so a hot
    null key is caught too.  When no key is hot the second part is None, so callers skip
    the ordered path entirely.
    """
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > threshold).select(*[F.col(k).alias(f"_hot_{k}") for k in keys]))
    hot = cut_lineage(df.sparkSession, hot, "hot_keys")
    if hot.isEmpty():
        return df, None
    cond = same_group([df[k] for k in keys], [hot[f"_hot_{k}"] for k in keys])
    hot_b = F.broadcast(hot)
    return df.join(hot_b, cond, "left_anti"), df.join(hot_b, cond, "left_semi")
