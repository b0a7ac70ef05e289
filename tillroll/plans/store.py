"""Warehouse tables on shared storage, replaced part by part and published load by load.

A dimension is split by a hash of its key into parts, each in a folder of its own; the fact has one
part per load. A load writes new folders for the parts that it changes and leaves all others alone.
One row appended to the log then publishes the load, by naming the folders that make up each table
from now on. Readers see the last published load. What a stopped load left behind is never read,
so the load is simply run again. Loads run one at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import read_if_there

# Parts of a dimension. Each is written by one task: choose so that a part holds 100 MB or so.
PARTS = 32
LOG = ("number long, since long, files array<string>, last_id long, n_parts int, "
       "parts map<string, map<long, string>>, schemas map<string, string>")


@dataclass
class Load:
    """The tables as one load leaves them; ``since`` is the load that last replaced them all."""

    spark: SparkSession
    root: str
    number: int = 0
    since: int = 0
    files: Sequence[str] = ()
    last_id: int = 0
    n_parts: int = PARTS
    parts: dict[str, dict[int, str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def part_of(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.n_parts)).cast("long")

    def read(self, table: str, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts; ``part`` and other folder columns are left out."""
        schema = StructType.fromJson(json.loads(self.schemas[table]))
        folders = [folder for part, folder in self.parts[table].items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        table_folder = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return table_folder.parquet(*folders).select(*schema.names)

    def folder(self, table: str) -> str:
        """Where this load writes its rows of a table."""
        return f"{self.root}/{table}/load={self.number:08d}-{self.name}"

    def replace(self, table: str, rows: DataFrame, keys: Sequence[str], parts: Sequence[int] | None = None) -> None:
        """Write ``rows`` as the new content of a table, or of those of its parts that are named."""
        folder = self.folder(table)
        rows.withColumn("part", self.part_of(keys)).repartition("part").write.partitionBy("part").parquet(folder)
        written = self.spark.read.schema("part long").parquet(folder).distinct().collect()
        kept = {p: f for p, f in self.parts.get(table, {}).items() if parts is not None and p not in parts}
        self.parts[table] = kept | {r.part: f"{folder}/part={r.part}" for r in written}
        self.schemas[table] = rows.schema.json()

    def merge(self, table: str, more: DataFrame, keys: Sequence[str],
              merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that hold keys of ``more`` by ``merged(their rows, more)``."""
        touched = [r[0] for r in more.select(self.part_of(keys)).distinct().collect()]
        if touched:
            self.replace(table, merged(self.read(table, touched), more), keys, touched)

    def publish(self) -> None:
        row = (self.number, self.since, list(self.files), self.last_id, self.n_parts, self.parts, self.schemas)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def published(spark: SparkSession, root: str) -> Load | None:
    """The last published load below ``root``."""
    log = read_if_there(spark, f"{root}/log")
    row = log.orderBy(F.desc("number")).first() if log is not None else None
    return row and Load(spark, root, **row.asDict())


def next_load(spark: SparkSession, root: str, fresh: bool = False) -> Load:
    """A load to follow the last published one; a ``fresh`` one starts without any tables."""
    last = published(spark, root) or Load(spark, root, number=-1)
    if fresh:
        return Load(spark, root, last.number + 1, last.number + 1)
    return Load(spark, root, last.number + 1, last.since, (), last.last_id, last.n_parts, last.parts, last.schemas)


def new_lines(raw: DataFrame, load: Load) -> DataFrame:
    """The lines of files that no load since the last replacement has covered."""
    log = read_if_there(load.spark, f"{load.root}/log")
    if log is None:
        return raw
    loaded = log.where(F.col("number") >= load.since).select(F.explode("files").alias("source_file")).distinct()
    return raw.join(loaded, "source_file", "left_anti")
