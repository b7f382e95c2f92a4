"""The rows of a group that no other row of it beats in every respect."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Mask of the distinct points that no other is at least equal to in every column."""
    kept = np.arange(len(points))
    # Points with a great sum beat many others, so few are left to compare.
    kept = kept[np.argsort(-points.sum(axis=1, dtype=float), kind="stable")]
    at = 0
    while at < len(kept):
        me = points[kept[at]]
        left = (points[kept] > me).any(axis=1)
        left[at] = True
        at = int(left[:at].sum()) + 1
        kept = kept[left]
    mask = np.zeros(len(points), bool)
    mask[kept] = True
    return mask


def skyline(df: DataFrame, group: str, values: Sequence[str]) -> DataFrame:
    """The distinct ``group, *values`` that no other of the group beats; nulls must be gone.

    Each task first reduces its own rows, a batch at a time, so that only candidates meet in the
    task that finishes a group.
    """
    values = list(values)
    distinct = df.select(group, *values).distinct()

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [part[unbeaten(part[values].to_numpy())] for _, part in rows.groupby(group, sort=False)]
        return pd.concat(parts) if parts else rows

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = best(batch if held is None else pd.concat([held, batch]))
        if held is not None:
            yield held

    candidates = distinct.mapInPandas(reduce, distinct.schema)
    return candidates.repartition(group).mapInPandas(reduce, distinct.schema)
