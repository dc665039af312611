"""Keyed Parquet tables with in-place upserts.

A keyed table is stored in buckets of consecutive key values, one
``bucket=<n>`` folder per ``width`` keys (bucket = key div width). Ids of new
order lines and products grow over time, so a day's new rows land in the
newest buckets and a revision lands in the bucket of its key: an increment
touches few buckets, and buckets stay bounded in size as the table grows.

An upsert reads only the bucket folders its increment hits (partition
pruning on the bucket numbers), leaves out what the table already has where it
can compare versions, keeps the newest version per key from old and new rows, stores the result in the shared folder and then replaces just those
bucket folders. Before it replaces anything, it notes the stored result in the
table's log. If the job stops while folders are being replaced, readers take these
buckets from the noted result, and the next upsert finishes the replacement first. So
no key is lost, and because newest-wins is idempotent, repeating an upsert
changes nothing. One job at a time may write to a table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sources.parquet import exists, overwrite_table, read_or_empty
from daybook.sources.warehouse import new_folder

BUCKET = "bucket"

DEFAULT_WIDTH = 1_000_000
"""Keys per bucket: with dense integer ids, about a million rows per bucket folder."""

CROWDED = 1_000_000
"""A key with more rows than this is reduced in every task before its rows meet in one."""

ROWS_PER_TASK = 250_000
"""Rows that one task merges and stores, about, so that a larger table gives more tasks and not larger ones."""

CHANGED = "_changed"
REPLACED = "_replaced"
"""Beside the rows of a compared merge: whether it inserted or replaced the row, and values of the row that it replaced."""

_STORED = "_stored"


def _single_key(key: Sequence[str]) -> str:
    if len(key) != 1:
        raise ValueError("a keyed table needs a single integer key column")
    return key[0]


def _bucketed(df: DataFrame, key: Sequence[str], width: int) -> DataFrame:
    k = F.col(_single_key(key)).cast("long")
    return df.withColumn(BUCKET, F.floor(k / F.lit(width)).cast("long"))


@contextmanager
def _computed_once(df: DataFrame) -> Iterator[None]:
    """Keep the rows of ``df`` on the executors' disks while it is read several times.

    Counting rows, finding key ranges and shuffling would each parse the source again. The rows
    take about as much disk as shuffling them does.
    """
    if df.storageLevel.useDisk or df.storageLevel.useMemory:  # the caller keeps them, for as long as it needs
        yield
        return
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist()


def _meta_path(path: str) -> str:
    # Spark skips folders starting with "_" when it reads the table itself.
    return f"{path.rstrip('/')}/_keyed"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_merges"


_LOG = "at long, merge string, merged string"


def _spread(df: DataFrame, key: Sequence[str], width: int) -> tuple[list[int], list[int], int]:
    """The bucket numbers in ``df``, its crowded keys, at most one per ``CROWDED`` rows, and its number of rows with a key."""
    k = _single_key(key)
    per_key = _bucketed(df.select(k).dropna(), key, width).groupBy(BUCKET, k).count()
    crowded = F.collect_list(F.when(F.col("count") > CROWDED, F.col(k))).alias("crowded")
    found = per_key.groupBy(BUCKET).agg(crowded, F.sum("count").alias("rows")).collect()
    return [r[BUCKET] for r in found], [c for r in found for c in r["crowded"]], sum(r["rows"] for r in found)


def _in_ranges(df: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows, split by key ranges into tasks of about ``ROWS_PER_TASK`` rows or fewer."""
    k = F.col(_single_key(key))
    needed = -(-rows // ROWS_PER_TASK)
    if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(needed, k)
    return df.repartitionByRange(k)


def _newest_in_ranges(
    df: DataFrame, key: Sequence[str], newest: Callable[[DataFrame], DataFrame], crowded: Sequence[int], rows: int = 0
) -> DataFrame:
    """``newest`` of ``df``, computed in the key ranges in which it is stored, so each row is shuffled once."""
    return newest(_in_ranges(_reduced(df, key, newest, crowded), key, rows))


def _reduced(
    df: DataFrame, key: Sequence[str], newest: Callable[[DataFrame], DataFrame], crowded: Sequence[int]
) -> DataFrame:
    """``df`` with only the newest row of each crowded key."""
    if not crowded:
        return df
    many = F.coalesce(F.col(_single_key(key)).isin(*crowded), F.lit(False))
    return newest(df.where(many)).unionByName(df.where(~many))


def _write_buckets(ranges: DataFrame, path: str, key: Sequence[str], width: int) -> None:
    # Range-partitioned on the key: tasks write contiguous, sorted key ranges,
    # so a bucket is written by as many tasks as its size needs and every
    # file covers a narrow key range (tight min/max statistics for lookups).
    # A compared merge also keeps changed rows apart, so they are found without reading the others.
    folders = [BUCKET, *(c for c in ranges.columns if c == CHANGED)]
    rows = _bucketed(ranges, key, width).sortWithinPartitions(*folders, _single_key(key))
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*folders).parquet(path)


def write_keyed(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    width: int = DEFAULT_WIDTH,
    newest: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Store ``df`` as a keyed table, replacing any table at ``path``.

    ``df`` has one row per key, or ``newest`` reduces it to that.
    """
    with _computed_once(df):
        _, crowded, rows = _spread(df, key, width)
        ranges = _newest_in_ranges(df, key, newest, crowded, rows) if newest else _in_ranges(df, key, rows)
        _write_buckets(ranges, path, key, width)
    df.sparkSession.createDataFrame([(width,)], "width long").write.mode("overwrite").json(_meta_path(path))


def bucket_width(spark: SparkSession, path: str) -> int:
    """The bucket width a keyed table was created with."""
    return int(spark.read.schema("width long").json(_meta_path(path)).first()[0])


def _log(spark: SparkSession, path: str, merge: str, merged: str | None) -> None:
    """Note that the buckets stored at ``merged`` are about to replace those of the table, or, without it, that they have."""
    entry = spark.createDataFrame([(time.time_ns(), merge, merged)], _LOG)
    entry.coalesce(1).write.mode("append").parquet(_log_path(path))


def _unfinished(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """The last merge into the table and where its buckets are stored, if they may not all have replaced the old ones."""
    last = read_or_empty(spark, _log_path(path), _LOG).orderBy(F.desc("at")).first()
    return (last["merge"], last["merged"]) if last and last["merged"] else None


def _buckets(df: DataFrame) -> list[int]:
    """The bucket numbers in ``df``: at most 2^32 / width values for an integer key, whatever the data size."""
    return [r[0] for r in df.select(BUCKET).distinct().collect()]


def _merged_rows(spark: SparkSession, merged: str) -> DataFrame:
    """The rows stored at ``merged``; of a compared merge, with ``CHANGED`` and ``REPLACED``."""
    rows = spark.read.parquet(merged)
    if CHANGED in rows.columns:  # read from folder names, as text
        rows = rows.withColumn(CHANGED, F.col(CHANGED).cast("boolean"))
    return rows


def _merged_buckets(spark: SparkSession, merged: str) -> DataFrame:
    """The rows stored at ``merged``; of a compared merge, those of buckets in which a row changes."""
    rows = _merged_rows(spark, merged)
    if CHANGED in rows.columns:
        rows = rows.where(F.col(BUCKET).isin(_buckets(rows.where(CHANGED)))).drop(CHANGED, REPLACED)
    return rows


def _replace(spark: SparkSession, path: str, merge: str, merged: str) -> None:
    """Replace buckets of the table by those stored at ``merged``; doing so again changes nothing."""
    writer = _merged_buckets(spark, merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", "zstd").partitionBy(BUCKET).parquet(path)
    _log(spark, path, merge, None)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table with their buckets, those of an unfinished merge included."""
    table = spark.read.parquet(path)
    unfinished = _unfinished(spark, path)
    if unfinished:
        merged = _merged_buckets(spark, unfinished[1])
        table = table.where(~F.col(BUCKET).isin(_buckets(merged))).unionByName(merged)
    return table


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a keyed table, in ``schema``'s column order when given."""
    df = _stored(spark, path).drop(BUCKET)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def _newer(fresh: DataFrame, stored: DataFrame, key: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """The rows of ``fresh`` that are new or newer than the stored row of their key."""
    rank = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(version)])
    known = stored.select(*key, rank.alias("_known"))
    both = fresh.withColumn("_version", rank).join(known, [*key], "left")
    return both.where("_known is null or _version > _known").select(*fresh.columns)


def _finish(spark: SparkSession, path: str) -> None:
    """Finish a merge that stopped while it replaced buckets."""
    unfinished = _unfinished(spark, path)
    if unfinished:
        _replace(spark, path, *unfinished)


def upsert_keyed(
    spark: SparkSession,
    path: str,
    increment: DataFrame,
    key: Sequence[str],
    newest: Callable[[DataFrame], DataFrame],
    width: int = DEFAULT_WIDTH,
    version: Sequence[Column] = (),
) -> None:
    """Merge ``increment`` into the keyed table at ``path``: newer versions replace, new keys insert.

    ``newest`` reduces a frame to one row per key. Keys absent from the
    increment stay as they are. The first upsert creates the table with
    ``width`` keys per bucket; later upserts keep the table's own width.

    With ``version``, the values by which ``newest`` orders the rows of a key, rows that the
    table already has, or has newer, are found from these values alone, and
    buckets in which nothing changes are not rewritten.
    """
    with _computed_once(increment):
        _upsert(spark, path, increment, key, newest, width, version)


def _upsert(
    spark: SparkSession,
    path: str,
    increment: DataFrame,
    key: Sequence[str],
    newest: Callable[[DataFrame], DataFrame],
    width: int,
    version: Sequence[Column],
) -> None:
    if not exists(spark, _meta_path(path), "json"):
        write_keyed(increment, path, key, width, newest)
        return
    _finish(spark, path)
    width = bucket_width(spark, path)
    # Only the key column is read to find the buckets. Filtering on them prunes the
    # stored table to those folders before any file is read.
    touched, crowded, rows = _spread(increment, key, width)
    table = spark.read.parquet(path)
    if version and touched:
        changes = new_folder(spark, "changes")
        overwrite_table(_newer(newest(increment), table.where(F.col(BUCKET).isin(touched)), key, version), changes)
        increment = spark.read.parquet(changes)
        touched, crowded, rows = _spread(increment, key, width)
    if not touched:
        return
    old = table.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = new_folder(spark, "merge")
    both = old.unionByName(increment.select(*old.columns))
    _write_buckets(_newest_in_ranges(both, key, newest, crowded, old.count() + rows), merged, key, width)
    _take_over(spark, path, merged)


def _take_over(spark: SparkSession, path: str, merged: str) -> None:
    """Note the merge in the table's log, then replace the buckets that it changes."""
    merge = uuid.uuid4().hex
    _log(spark, path, merge, merged)
    _replace(spark, path, merge, merged)


def _newest_and_replaced(
    both: DataFrame, key: Sequence[str], version: Sequence[Column], compared: Sequence[str]
) -> DataFrame:
    """The newest row per key, the stored one if versions are equal, with ``CHANGED`` and ``REPLACED``."""
    rank = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(version)])
    row = F.struct(*[c for c in both.columns if c != _STORED])
    per_key = both.dropna(subset=[*key]).groupBy(*key).agg(
        F.max(F.struct(rank.alias("rank"), _STORED, row.alias("row"))).alias("newest"),
        F.max(F.when(F.col(_STORED), F.struct(*compared))).alias("before"),
    )
    changed = ~F.col(f"newest.{_STORED}")
    return per_key.select("newest.row.*", changed.alias(CHANGED), F.when(changed, F.col("before")).alias(REPLACED))


def upsert_compared(
    spark: SparkSession,
    path: str,
    increment: DataFrame,
    key: Sequence[str],
    newest: Callable[[DataFrame], DataFrame],
    version: Sequence[Column],
    compared: Sequence[str],
) -> DataFrame:
    """Merge ``increment`` into an existing keyed table, and tell for every row what that changed.

    Returns the columns ``compared`` of all rows after the merge, with ``CHANGED`` and, in
    ``REPLACED``, the same columns of the row that was replaced, if any. The merge itself finds the
    changes, so stored rows are shuffled once for both.
    """
    with _computed_once(increment):
        return _upsert_compared(spark, path, increment, key, newest, version, compared)


def _upsert_compared(
    spark: SparkSession,
    path: str,
    increment: DataFrame,
    key: Sequence[str],
    newest: Callable[[DataFrame], DataFrame],
    version: Sequence[Column],
    compared: Sequence[str],
) -> DataFrame:
    _finish(spark, path)
    width = bucket_width(spark, path)
    touched, crowded, rows = _spread(increment, key, width)
    table = spark.read.parquet(path)
    unchanged = F.lit(False).alias(CHANGED), F.when(F.lit(False), F.struct(*compared)).alias(REPLACED)
    kept = table.where(~F.col(BUCKET).isin(touched)).select(*compared, *unchanged)
    if not touched:
        return kept
    old = table.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    fresh = _reduced(increment, key, newest, crowded).select(*old.columns)
    both = old.withColumn(_STORED, F.lit(True)).unionByName(fresh.withColumn(_STORED, F.lit(False)))
    ranges = _newest_and_replaced(_in_ranges(both, key, old.count() + rows), key, version, compared)
    merged = new_folder(spark, "merge")
    _write_buckets(ranges, merged, key, width)
    _take_over(spark, path, merged)
    return _merged_rows(spark, merged).select(*compared, CHANGED, REPLACED).unionByName(kept)
