"""Stored tables kept up to date by key, and the versioned folders that hold them.

A stored table lives in a folder of numbered versions, ``v=000001``, ``v=000002`` ...; each
version is a complete Parquet table, and it counts once Spark has written its ``_SUCCESS``
marker.  A merge reads the latest committed version, keeps per key the row with the greatest
order, and writes a new version only when some row changed, so re-running a merge on the
same input changes nothing.  Readers never see a half-written version, and a job lost
mid-write leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtside.operators.ordered import same_group
from courtside.operators.records import latest
from courtside.session import cut_lineage

_VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path itself and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the fully written versions of the table at ``table_path``."""
    fs, root, jvm = filesystem(spark, table_path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def _next_version(spark: SparkSession, table_path: str) -> int:
    """One more than any version folder present, committed or left half-written by a lost
    job, so a new version never lands in an existing folder."""
    fs, root, _ = filesystem(spark, table_path)
    if not fs.exists(root):
        return 1
    numbers = [int(st.getPath().getName()[len(_VERSION_PREFIX):]) for st in fs.listStatus(root)
               if st.isDirectory() and st.getPath().getName().startswith(_VERSION_PREFIX)]
    return max(numbers, default=0) + 1


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{_VERSION_PREFIX}{version:06d}"


def read_stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a stored table, or None when there is none yet."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_path, versions[-1]))


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    key: str | Sequence[str],
    order: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into the stored table at ``table_path`` and return the table.

    Per key the row with the greatest ``order`` wins, stored rows included; an incoming row
    equal to the stored one is no change.  Without ``order`` an incoming row replaces the
    stored row of its key.  ``unique`` says the updates already hold one row per key, which
    saves the aggregation that would otherwise reduce them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = updates.columns
    if unique:
        incoming = updates
    elif order:
        incoming = latest(updates, keys, order, [c for c in cols if c not in keys]).select(*cols)
    else:
        incoming = updates.dropDuplicates(keys)
    current = read_stored(spark, table_path)
    if current is None:
        return replace_table(spark, incoming, table_path)
    # Written once: the check for changes and the merge both read it.
    new = cut_lineage(spark, incoming, "merge_updates").select(F.struct(*cols).alias("new"))
    old = current.select(F.struct(*cols).alias("old"))
    same = same_group([F.col(f"old.{k}") for k in keys], [F.col(f"new.{k}") for k in keys])
    newer = F.col("new").isNotNull()
    if order:
        places = [F.struct(*[F.col(f"{side}.{o}") for o in order]) for side in ("new", "old")]
        newer &= F.col("old").isNull() | (places[0] >= places[1])
    both = old.join(new, same, "full_outer")
    # Written once too, so that stored and new rows are shuffled only once.
    merged = cut_lineage(spark, both.select(
        F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row"),
        (newer & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed")), "merged_rows")
    if merged.where("changed").isEmpty():
        return current
    return replace_table(spark, merged.select("row.*"), table_path)


def merge_groups(spark: SparkSession, updates: DataFrame, table_path: str, group: str) -> DataFrame:
    """Replace all stored rows of every ``group`` that ``updates`` has rows of, and return the
    table.  Nothing is written when no row changes."""
    current = read_stored(spark, table_path)
    if current is None:
        return replace_table(spark, updates, table_path)
    new = cut_lineage(spark, updates, "merge_updates")
    current = current.select(*new.columns)
    groups = new.select(F.col(group).alias("_group")).distinct()
    same = F.col(group).eqNullSafe(F.col("_group"))
    replaced = current.join(groups, same, "left_semi")
    if new.exceptAll(replaced).isEmpty() and replaced.exceptAll(new).isEmpty():
        return current
    return replace_table(spark, current.join(groups, same, "left_anti").unionByName(new), table_path)


def _digest(df: DataFrame) -> Row:
    """The number of rows and a hash of them all, in any order."""
    return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first()


def replace_if_changed(spark: SparkSession, df: DataFrame, table_path: str, key: str) -> DataFrame:
    """Make ``df``, one row per ``key``, the stored table, unless it already is; return it."""
    current = read_stored(spark, table_path)
    if current is None:
        return replace_table(spark, df, table_path)
    df = cut_lineage(spark, df, "merge_updates")
    # Different digests prove a change; only equal ones need the rows compared.
    if _digest(df) != _digest(current.select(*df.columns)):
        return replace_table(spark, df, table_path)
    new, old = (t.select(F.struct(*df.columns).alias(side)) for t, side in ((df, "new"), (current, "old")))
    both = new.join(old, same_group([F.col(f"new.{key}")], [F.col(f"old.{key}")]), "full_outer")
    if both.where(~F.col("new").eqNullSafe(F.col("old"))).isEmpty():
        return current
    return replace_table(spark, df, table_path)


def replace_table(spark: SparkSession, df: DataFrame, table_path: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as the next version of the stored table and return it."""
    target = version_path(table_path, _next_version(spark, table_path))
    df.write.parquet(target, compression=compression)
    return spark.read.parquet(target)
