"""Sinks: keyed stores, append-only tables, and a tee to several outputs.

All writes are plain Parquet or JSON files under a folder the caller names, one
folder per batch.  A replayed batch overwrites its own folder, so writes are
idempotent.  Readers of a keyed store take per key the row of the latest batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.arrays import bit_is_set
from docweave.session import new_work_dir


BATCH, FOLD = "batch=", "batch=fold-"


def batch_ids(spark: SparkSession, folder: str, kind: str = BATCH) -> list[int]:
    """The completed batches (or folds) under ``folder``, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [(p, re.fullmatch(rf"{kind}(-?\d+)", p.getName())) for p in (entry.getPath() for entry in files.listStatus(path))]
    return sorted(int(m[1]) for p, m in found if m and files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def set_down(rows: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to the new ``folder``, split by the columns ``by``, and read them back.

    Plans that use them again then begin at these files.  The plan of persisted rows would be part of each, and would double with every step.
    """
    rows.write.partitionBy(*by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def complete_folders(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The latest complete fold under ``folder`` and the complete batches after it, oldest first.

    A folder counts once its writer has marked it complete, which is a single step.  So a reader
    sees either all batches or the fold that stands for them, also while a fold runs or after
    one was interrupted.
    """
    folds = batch_ids(spark, folder, FOLD)
    last = folds[-1] if folds else None
    batches = [i for i in batch_ids(spark, folder) if (last is None or i > last) and (before is None or i < before)]
    return [os.path.join(folder, f"{FOLD}{last}")] * bool(folds) + [os.path.join(folder, f"{BATCH}{i}") for i in batches]


MOST_BLOCKS = 4096  # of 32,768 numbers and 4 KB each


def fit_in_blocks(keys: DataFrame) -> bool:
    """Whether the whole numbers in the only column of ``keys`` lie close enough for bitmaps that every task can hold."""
    blocks = keys.select(F.bitmap_bucket_number(keys.columns[0])).distinct()
    return blocks.limit(MOST_BLOCKS + 1).count() <= MOST_BLOCKS


def _with_blocks(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to the bitmap (``_keys``) of the keys that lie in the same block as their ``key``.

    Null keys have a block of their own.  A join on one whole number needs little memory: every task holds the bitmaps and hardly more.
    """
    no_block = F.lit(-2**63)
    block = F.coalesce(F.bitmap_bucket_number(keys.columns[0]), no_block).alias("_block")
    blocks = keys.groupBy(block).agg(F.bitmap_construct_agg(F.bitmap_bit_position(keys.columns[0])).alias("_keys"))
    return rows.join(F.broadcast(blocks), F.coalesce(F.bitmap_bucket_number(key), no_block) == F.col("_block"), how)


def without_keys(rows: DataFrame, keys: DataFrame, in_blocks: bool) -> DataFrame:
    """The ``rows`` whose key is not in ``keys``, which has the key's column only.

    With ``in_blocks`` (see ``fit_in_blocks``) every task gets the keys as bitmaps and ``rows`` stay where they are; otherwise both are shuffled.
    """
    key = keys.columns[0]
    if not in_blocks:
        other = keys.select(F.col(key).alias("_key"))
        return rows.join(other, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    joined = _with_blocks(rows, key, keys, "left")
    return joined.where(~F.coalesce(bit_is_set(F.col("_keys"), F.bitmap_bit_position(key)), F.col("_keys").isNotNull())).select(*rows.columns)


def with_keys(rows: DataFrame, key: str, keys: DataFrame, in_blocks: bool) -> DataFrame:
    """The ``rows`` whose ``key`` is in the only column of ``keys``; ``in_blocks`` as for ``without_keys``."""
    if not in_blocks:
        return rows.join(keys.select(F.col(keys.columns[0]).alias("_key")), F.col(key) == F.col("_key"), "left_semi")
    return _with_blocks(rows, key, keys, "inner").where(bit_is_set(F.col("_keys"), F.bitmap_bit_position(key))).select(*rows.columns)


class KeyedStore:
    """Rows by key: per key, the latest batch's row or delete marker.

    With ``partitions``, each batch is split by the first key (a whole number) modulo that number, so
    that a lookup opens only the files that can hold its keys.  ``schema`` is that of the rows; it is needed to read a store that may be empty.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ("id",), partitions: int = 0,
                 schema: T.StructType | None = None):
        self.spark, self.folder, self.keys, self.partitions = spark, folder, list(keys), partitions
        self.schema = schema
        self.written: set[int] = set()  # batches whose folders this object has made

    def write(self, rows: DataFrame, batch_id: int, keys: DataFrame | None = None,
              present: DataFrame | None = None) -> None:
        """Upsert ``rows``; of the given ``keys``, those without a row are marked deleted.

        ``present`` may give the keys of ``rows`` where that is cheaper than to build the rows again.
        """
        cols = rows.columns
        out = rows.withColumn("_deleted", F.lit(False))
        if keys is not None:
            gone = keys.select(*self.keys).join((rows if present is None else present).select(*self.keys), self.keys, "left_anti")
            out = out.unionByName(gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True)
        self._save(out.select(*cols, "_deleted", F.lit(batch_id).cast("long").alias("_batch")), f"batch={batch_id}")
        self.written.add(batch_id)

    def _save(self, rows: DataFrame, name: str) -> None:
        path = os.path.join(self.folder, name)
        if not self.partitions:
            return rows.write.mode("overwrite").parquet(path)
        placed = rows.withColumn("_part", F.pmod(F.col(self.keys[0]), F.lit(self.partitions)).cast("int"))
        placed.hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the store's content in a new batch and return what is now stored."""
        done = batch_ids(self.spark, self.folder)
        self.write(rows, done[-1] + 1 if done else 0, self.read().select(*self.keys) if done else None)
        return self.read()

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """The live rows, by default of the whole store."""
        folders = complete_folders(self.spark, self.folder) if folders is None else folders
        reader = self.spark.read
        if self.schema is not None:
            kept = [T.StructField("_deleted", T.BooleanType()), T.StructField("_batch", T.LongType())]
            reader = reader.schema(T.StructType([*self.schema, *kept, *[T.StructField("_part", T.IntegerType())] * bool(self.partitions)]))
            if not folders:
                return self.spark.createDataFrame([], self.schema)
        reader = reader.option("basePath", self.folder)
        if len(folders) > 1 and self.partitions and len(self.keys) == 1:
            # Most rows lie in the oldest folder and are still the latest of their key: they need not be grouped.
            later = reader.parquet(*folders[1:]).select(*self.keys)
            oldest = without_keys(self.read(folders[:1]), later, fit_in_blocks(later))
            return oldest.unionByName(self.read(folders[1:]))
        log = reader.parquet(*folders).drop("_part", "batch")
        cols = [c for c in log.columns if c not in ("_batch", "_deleted", *self.keys)]
        if len(folders) == 1:  # nothing to choose between
            return log.where(~F.col("_deleted")).drop("_batch", "_deleted")
        last = log.groupBy(*self.keys).agg(F.max_by(F.struct("_deleted", *cols), F.col("_batch")).alias("r"))
        return last.where(~F.col("r._deleted")).select(*self.keys, *[F.col("r")[c].alias(c) for c in cols])

    def fold(self, upto: int) -> None:
        """Put one folder with every live row in place of all batches up to ``upto``, which must be final.

        Readers that have begun on the old folders can finish: these go only with the next fold, and
        only if this object wrote them.  Folders of earlier runs stay, unread.
        """
        folds = batch_ids(self.spark, self.folder, FOLD)
        if folds and folds[-1] >= upto:
            return
        covered = complete_folders(self.spark, self.folder, before=upto + 1)
        if not covered:
            return
        rows = self.read(covered).withColumns({"_deleted": F.lit(False), "_batch": F.lit(upto).cast("long")})
        self._save(rows, f"{FOLD}{upto}")
        for i in sorted(i for i in self.written if folds and i <= folds[-1]):
            delete_folder(self.spark, os.path.join(self.folder, f"batch={i}"))
            self.written.remove(i)


class AppendTable:
    """A table that only grows; with ``keys``, rows whose key it holds are not appended again."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = (), fmt: str = "parquet"):
        self.spark, self.folder, self.keys, self.fmt = spark, folder, list(keys), fmt

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new batch.

        Returns the whole table if it has keys, otherwise the batch as stored.
        JSON documents carry their nulls explicitly.
        """
        done = batch_ids(self.spark, self.folder)
        if done and self.keys:
            held = self.read(rows.schema).select(*self.keys)
            rows = rows.join(held, self.keys, "left_anti").select(*rows.columns)
        path = os.path.join(self.folder, f"batch={done[-1] + 1 if done else 0}")
        writer = rows.write.mode("overwrite").format(self.fmt)
        (writer.option("ignoreNullFields", "false") if self.fmt == "json" else writer).save(path)
        if self.keys:
            return self.read(rows.schema)
        return self.spark.read.format(self.fmt).schema(rows.schema).load(path)

    def read(self, schema) -> DataFrame:
        return self.spark.read.format(self.fmt).schema(schema).load(os.path.join(self.folder, "batch=*"))


RECORD_ID = ("topic", "partition", "offset")
STRETCH = 100_000  # offsets


class RecordLog:
    """An append-only table with one row per broker record (and per value of ``more_keys``).

    Rows lie in folders by topic and block of offsets.  A record that arrives again, however much
    later, is looked for in its own block only, and a replay of some topics or offsets opens only their files.
    With ``place``, a whole number that is equal for all copies of a record, that is its block instead.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, more_keys: Sequence[str] = (), block: int = 1_000_000,
                 place: Column | None = None):
        self.spark, self.folder, self.schema, self.block = spark, folder, schema, block
        self.place = F.floor(F.col("offset") / block) if place is None else place
        self.keys = [*RECORD_ID, *more_keys]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the ``rows`` whose record is not held yet; a replayed batch overwrites its own folder.

        A topic's records of one stretch of offsets go to one task, which finds their copies and writes them to one file.  So the files
        grow in number with the records, not with the tasks, and a stream over them takes no more batches than it needs.
        """
        rows = rows.withColumn("_stretch", F.floor(F.col("offset") / STRETCH)).repartition("topic", "_stretch")
        rows = rows.dropDuplicates([*self.keys, "_stretch"]).drop("_stretch").withColumn("block", self.place)
        if complete_folders(self.spark, self.folder, before=batch_id):
            blocks = [r[0] for r in rows.select("block").distinct().collect()]
            held = self.blocks(blocks, before=batch_id)
            rows = rows.join(held.select(*self.keys), self.keys, "left_anti")
        rows = rows.select(*self.schema.names, "block")
        rows.write.mode("overwrite").partitionBy("topic", "block").parquet(os.path.join(self.folder, f"{BATCH}{batch_id}"))

    def _rows(self, before: int | None = None) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField("block", T.LongType())])
        folders = complete_folders(self.spark, self.folder, before)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*folders).select(*schema.names)

    def blocks(self, blocks: Sequence[int], before: int | None = None) -> DataFrame:
        """The records of some blocks with their ``block``, optionally those appended before a batch."""
        return self._rows(before).where(F.col("block").isin(list(blocks)))

    def batch(self, batch_id: int) -> DataFrame:
        """The records that one batch has appended, with their ``block``."""
        schema = T.StructType([*self.schema, T.StructField("block", T.LongType())])
        return self.spark.read.schema(schema).parquet(os.path.join(self.folder, f"{BATCH}{batch_id}")).select(*schema.names)

    def read(self, topics: Sequence[str] | None = None, first: int | None = None) -> DataFrame:
        """The records, optionally of some ``topics`` only or from offset ``first`` on."""
        rows = self._rows()
        if topics is not None:
            rows = rows.where(F.col("topic").isin(list(topics)))
        if first is not None:
            rows = rows.where((F.col("block") >= first // self.block) & (F.col("offset") >= first))
        return rows.select(*self.schema.names)


def store_rows(rows: DataFrame, name: str, keys: Sequence[str] = ("id",), root: str | None = None) -> DataFrame:
    """Write ``rows`` to the keyed store ``name`` under ``root`` (a new work folder by default) and read them back."""
    spark = rows.sparkSession
    store = KeyedStore(spark, os.path.join(root or new_work_dir(spark, name), "store", name), keys)
    return store.replace(rows).select(*rows.columns)


def append_rows(rows: DataFrame, name: str, keys: Sequence[str] = (), root: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Append ``rows`` to the table ``name`` under ``root`` (a new work folder by default) and read them back."""
    spark = rows.sparkSession
    return AppendTable(spark, os.path.join(root or new_work_dir(spark, name), name), keys, fmt).append(rows)


def append_batch(folder: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each batch under its own folder (replays overwrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(os.path.join(folder, f"batch={batch_id}"))

    return write


def tee(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One foreachBatch function feeding several sinks from one persisted batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def _print_rows(rows) -> None:
    for row in rows:
        print(row[0])


def console(column: str) -> Callable[[DataFrame, int], None]:
    """Print ``column`` of every row to the console of the executor that holds it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(column).foreachPartition(_print_rows)

    return write
