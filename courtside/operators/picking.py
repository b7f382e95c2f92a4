"""Keep or drop numbered rows of a large table without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage

#: Rows of one bitmap: Spark's bitmaps have 4096 bytes.
BITMAP_ROWS = 32_768

#: Bitmaps that are broadcast at once, 64 MB of them.
BITMAPS = 16_384

#: Bits of a number from ``monotonically_increasing_id`` that count within a partition.
PARTITION_BITS = 33


def slices(bitmaps: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of partitions, together all of them, that hold at most ``most`` bitmaps each.

    Reads one row for each partition of the numbered table.  A partition is never cut.
    """
    part = F.shiftright("row_block", PARTITION_BITS - 15).alias("part")
    cuts, held = [0], 0
    for part, n in bitmaps.groupBy(part).count().orderBy("part").collect():
        if held and held + n > most:
            cuts.append(part)
            held = 0
        held += n
    return list(zip(cuts, [*cuts[1:], (1 << 30) - 1], strict=True))


def pick_rows(table: DataFrame, rows: DataFrame, keep: bool, number: str = "row", most: int = BITMAPS) -> DataFrame:
    """The rows of ``table`` whose ``number`` is in ``rows`` (``keep``), or is not.

    ``number`` comes from ``monotonically_increasing_id`` and was written with the table.  The
    decisions become one bit for each row, which is broadcast; if that is too much at once, the
    table is read in as many ranges as needed.  So the table's rows stay where they are, whatever
    their number.  Repeated numbers in ``rows`` count once, and nulls match nothing.
    """
    block = F.expr(f"{number} div {BITMAP_ROWS}")
    bitmaps = cut_lineage(
        table.sparkSession,
        rows.filter(F.col(number).isNotNull())
        .groupBy(block.alias("row_block"))
        .agg(F.bitmap_construct_agg(F.col(number) % BITMAP_ROWS).alias("bits")),
        "row_bitmaps",
    )
    byte = F.expr(f"conv(hex(substring(bits, cast({number} % {BITMAP_ROWS} div 8 AS int) + 1, 1)), 16, 10)")
    marked = F.coalesce(F.getbit(byte.cast("int"), (F.col(number) % 8).cast("int")) == 1, F.lit(False))
    ranges, picked = slices(bitmaps, most), None
    for low, high in ranges:
        part, held = table, bitmaps
        if len(ranges) > 1:
            part = part.filter((F.col(number) >= low << PARTITION_BITS) & (F.col(number) < high << PARTITION_BITS))
            shift = PARTITION_BITS - 15
            held = held.filter((F.col("row_block") >= low << shift) & (F.col("row_block") < high << shift))
        joined = part.withColumn("row_block", block).join(F.broadcast(held), "row_block", "left")
        chosen = joined.filter(marked if keep else ~marked).select(*table.columns)
        picked = chosen if picked is None else picked.union(chosen)
    return picked
