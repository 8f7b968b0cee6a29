"""Table state kept between batches of the change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.state import apply_last_changes
from docweave.schema import TABLES, Tables
from docweave.sinks import batch_ids


class ChangeState:
    """Per-table change state: the export plus one folder of last changes per batch."""

    def __init__(self, spark: SparkSession, root: str, exports: Tables, names: list[str]):
        self.spark, self.root, self.exports, self.names = spark, root, exports, names

    def folder(self, name: str) -> str:
        return os.path.join(self.root, "state", name)

    def write_batch(self, batch_id: int, changes: dict[str, DataFrame]) -> None:
        for name in self.names:
            spec = TABLES[name]
            last = changes[name].where(F.col("pk").isNotNull()).groupBy("pk").agg(
                F.max_by(F.struct("_offset", "_deleted", *spec.column_names), F.col("_offset")).alias("r"))
            (last.select("pk", "r.*").write.mode("overwrite")
             .parquet(os.path.join(self.folder(name), f"batch={batch_id}")))

    def current(self, name: str) -> DataFrame:
        spec = TABLES[name]
        export = self.exports[name] if name in self.exports else None
        folder = self.folder(name)
        if not batch_ids(self.spark, folder):
            return export if export is not None else self.spark.createDataFrame([], spec.schema)
        log = self.spark.read.parquet(folder)
        last = log.groupBy("pk").agg(
            F.max_by(F.struct("_deleted", *spec.column_names), F.col("_offset")).alias("last"))
        return apply_last_changes(export, last, spec)

    def tables(self) -> Tables:
        return Tables({n: self.current(n) for n in self.names})
