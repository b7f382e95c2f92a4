"""Pages to records, and the latest version of every record.

A landed page row nests up to a page of records in ``data``.  ``explode_records`` turns the
rows into one row per record, projecting only the requested fields: it selects each field
as ``data.<path>`` and zips the arrays, which lets Parquet read just those nested columns
(an ``explode`` of the whole struct would read every field).

Zipping many arrays costs more than it saves, so beyond ``ZIP_FIELD_LIMIT`` fields the
records are exploded whole and the fields picked from each.

``latest`` keeps one row per key, chosen by the greatest ordering tuple.  It is a grouped
``max_by``: partial aggregation runs before the shuffle, so repeated landings of a hot page
collapse map-side instead of piling into one task as a window sort would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEYS = ("crawl_id", "feed", "page", "fetched_at")

# Up to this many fields, records are built by zipping pruned field arrays; beyond it the
# whole record struct is exploded, which is cheaper than a very wide zip.
ZIP_FIELD_LIMIT = 20

# The order that picks the latest landing of a record: greatest fetched_at, then crawl_id,
# feed and page.
LANDING_ORDER = ("fetched_at", "crawl_id", "feed", "page")


def is_valid_page(pages: DataFrame | None = None) -> Column:
    """A landed row holds a real page when both data and meta are present."""
    return F.col("data").isNotNull() & F.col("meta").isNotNull()


def valid_pages(pages: DataFrame) -> DataFrame:
    """Rows that hold a real page; error bodies land with data and meta null."""
    return pages.where(is_valid_page())


def explode_records(
    pages: DataFrame,
    fields: Mapping[str, str],
    keep: Sequence[str] = PAGE_KEYS,
    position: str | None = None,
) -> DataFrame:
    """One row per element of ``data``, with the page columns in ``keep``.

    ``fields`` maps an output name to a dotted path inside a record, such as
    ``{"game_id": "game.id"}``.  Rows with null ``data`` and empty pages give no rows.  When
    ``position`` is given, the element's index in ``data`` is added under that name.
    """
    keep_cols = [F.col(k) for k in keep]
    if len(fields) > ZIP_FIELD_LIMIT:
        picked = [F.col("_r." + path).alias(name) for name, path in fields.items()]
        if position:
            exploded = pages.select(*keep_cols, F.posexplode("data").alias(position, "_r"))
            return exploded.select(*keep, position, *picked)
        return pages.select(*keep_cols, F.explode("data").alias("_r")).select(*keep, *picked)
    arrays = [F.col("data." + path).alias(name) for name, path in fields.items()]
    zipped = F.arrays_zip(*arrays)
    if position:
        exploded = pages.select(*keep_cols, F.posexplode(zipped).alias(position, "_r"))
        return exploded.select(*keep, position, "_r.*")
    return pages.select(*keep_cols, F.inline(zipped))


def latest(
    records: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order`` tuple.

    Ties on the whole order tuple only occur between copies of one landing, which are equal.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if values is None:
        values = [c for c in records.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return records.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")
