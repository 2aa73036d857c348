"""The event store: decoded events written once, read by every view and report.

Events are stored in long form (one row per event with a `params` map),
partitioned by table name, sorted by chain and position inside each file so
block filters prune row groups. ``EventTables`` serves the typed
`alias__event` tables from it: envelope columns plus each parameter under its
ABI name, with exact text and a decimal(38,0) companion for uint256.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.columns import seq
from chainfold.sources.catalogue import Catalogue, TableSpec
from chainfold.sources.values import small_table


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory.

    Without one it is a folder in the warehouse, which all executors reach as well.
    """
    context = spark.sparkContext
    d = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/chainfold-work")
        d = context.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work root for one job's outputs."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def last_version(spark: SparkSession, commits: str, before: int | None = None) -> int | None:
    """The greatest committed `version` (below `before`), None when there is none."""
    try:
        done = spark.read.schema("version bigint").parquet(commits)
    except AnalysisException:
        return None
    return done.where("true" if before is None else F.col("version") < before).agg(F.max("version").alias("v")).first().v


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, where = _file_system(spark, path)
    file_system.mkdirs(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller itself has written before."""
    file_system, where = _file_system(spark, path)
    file_system.delete(where, True)


def envelope(df: DataFrame) -> list:
    return [
        "chain_id", "block_number", "block_hash", "block_timestamp",
        F.col("transaction_hash").alias("tx_hash"), "log_index", "address", seq().alias("_seq"),
    ]


class EventTables:
    """Typed access to decoded events (from a store on disk or from a lazy frame)."""

    def __init__(self, events: DataFrame, catalogue: Catalogue):
        self.events = events
        self.catalogue = catalogue
        self._specs = {s.name: s for s in catalogue.table_specs()}
        self._typed: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, path: str, catalogue: Catalogue) -> "EventTables":
        return cls(spark.read.parquet(path), catalogue)

    def names(self) -> list[str]:
        return list(self._specs)

    def spec(self, name: str) -> TableSpec:
        if name not in self._specs:
            raise KeyError(f"no event table named {name!r}")
        return self._specs[name]

    def rows(self, name: str) -> DataFrame:
        """Decoded rows of one table in long form (params map)."""
        self.spec(name)
        return self.events.where(F.col("table_name") == F.lit(name))

    def table(self, name: str) -> DataFrame:
        """One typed event table; empty, with its full schema, when it has no events.

        Frames are immutable, so each table's plan is built once and shared by every
        view that reads it.
        """
        if name not in self._typed:
            spec = self.spec(name)
            self._typed[name] = self.rows(name).select(*envelope(self.events), *spec.typed_columns())
        return self._typed[name]

    def tables_of(self, abi_name: str, event_name: str) -> list[tuple[str, DataFrame]]:
        """(alias, typed table) for every alias whose ABI declares the event."""
        out = []
        for alias in self.catalogue.alias_of_abi(abi_name):
            name = TableSpec(alias, abi_name, event_name, (), ()).name
            if name in self.names():
                out.append((alias, self.table(name)))
        return out

    def chains(self, spark: SparkSession) -> DataFrame:
        return self.catalogue.chains_frame(spark)


def write_events(events: DataFrame, path: str) -> None:
    """Write decoded events partitioned by table, sorted by chain and position within files.

    Chain stays an ordinary (sorted) column: every view reads all chains, and a
    chain partition column would only invite dynamic pruning subqueries into each
    join with a per-chain side, multiplying scans for no pruning.

    With no events at all, a partitioned write leaves no file to carry the schema,
    so an empty unpartitioned file is written instead; readers see the same columns.
    """
    (
        events.sortWithinPartitions("table_name", "chain_id", "block_number", "log_index")
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(path)
    )
    spark = events.sparkSession
    try:
        spark.read.parquet(path)
    except AnalysisException:
        small_table(spark, [], events.schema).coalesce(1).write.mode("overwrite").parquet(path)


def fingerprint(spark: SparkSession, root: str, names) -> tuple:
    """Identity of an input folder: total size and latest modification time of each table,
    read through Hadoop's FileSystem so it works for local, HDFS and object-store paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for n in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{n}.parquet")
        try:
            fs = path.getFileSystem(conf)
            summary = fs.getContentSummary(path)
            status = fs.getFileStatus(path)
            out.append((n, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
        except Exception:  # a missing table is part of the identity too
            out.append((n, None, None, None))
    return tuple(out)
