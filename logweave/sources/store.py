"""Log table, minute counts, rejects and reports that change together.

Parquet folders have no transactions over several tables, so a table of commits
decides what readers see:

* Every write goes to a new folder of its own and is invisible at first.  One row
  appended to the commits then shows all its tables at once.  A write that stops
  half-way never shows; its files stay behind, unread.
* A commit carries the batch it holds.  Committing a batch again replaces what the
  batch held before, so a retry or a replayed micro-batch changes nothing, and a
  corrected batch leaves no old rows.
* A :class:`Snapshot` reads the commits once and answers for all tables, so logs and
  counts always fit each other, whatever is committed meanwhile.

Minute counts are stored as deltas and summed when read.  Compaction writes the
visible rows of tables anew and names the batches that it replaces in them.  Expiry
hides whole dates and writes only the date of the cutoff anew.

One writer at a time is assumed.  Readers list only the folders they read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.times import truncate_minute, utc_literal
from logweave.operators.rollup import compact_rollup, rollup_minutes
from logweave.schema import ROLLUP_COLUMNS, STORE_SCHEMAS

WRITE = "write"
COMMIT_SCHEMA = (
    "version bigint, batch string, folder string, tables array<string>, replaces array<string>, "
    "expired_through date, last_id bigint"
)
_MISSING_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def _has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table; False when nothing
    was written there yet."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in _MISSING_TABLE:
            return False
        raise
    return True


class VersionedTable:
    """A table replaced as a whole, atomically for readers.

    Each version is written to a fresh folder; a pointer row appended to
    ``_versions`` afterwards makes it current.  Readers resolve the newest
    pointer, so they see the old or the new version, never a mix.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.pointers = f"{self.path}/_versions"

    def current_location(self, spark: SparkSession) -> str | None:
        if not _has_data(spark, self.pointers):
            return None
        row = spark.read.parquet(self.pointers).orderBy(F.col("version").desc()).select("location").first()
        return None if row is None else row["location"]

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        spark = df.sparkSession
        latest = None
        if _has_data(spark, self.pointers):
            latest = spark.read.parquet(self.pointers).agg(F.max("version")).first()[0]
        version = (latest or 0) + 1
        location = f"{self.path}/v{version:09d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            df = clustered(df, *partition_by)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
        spark.createDataFrame([(version, location)], "version long, location string").write.mode(
            "append"
        ).parquet(self.pointers)
        return location

    def read(self, spark: SparkSession) -> DataFrame | None:
        location = self.current_location(spark)
        return None if location is None else spark.read.parquet(location)


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of a date brought together, so that a date gets few files.  Spark joins
    small dates and splits large ones by their measured size."""
    return df.hint("rebalance", *columns)


@dataclass
class Batch:
    """What the commits say about one batch."""

    folder: str = ""
    tables: set[str] = field(default_factory=set)
    expired_through: dt.date | None = None


class Snapshot:
    """All tables of a store as of one moment."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version, self.last_id, self.batches = 0, None, {}
        commits = f"{path}/commits"
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(commits).collect() if _has_data(spark, commits) else []
        replaced: dict[str, set[str]] = {name: set() for name in STORE_SCHEMAS}
        for row in sorted(rows, key=lambda row: row["version"]):
            self.version = row["version"]
            if row["expired_through"]:
                self.batches.pop(row["batch"], None)
                for batch in self.batches.values():
                    batch.expired_through = max(row["expired_through"], batch.expired_through or row["expired_through"])
            # A batch committed again keeps its place, so what expired or was compacted stays away.
            batch = self.batches.setdefault(row["batch"], Batch())
            batch.folder, batch.tables = row["folder"], set(row["tables"])
            for name in row["tables"]:
                replaced[name].update(row["replaces"])
            if row["last_id"] is not None:
                self.last_id = max(row["last_id"], self.last_id or row["last_id"])
        for name, hidden in replaced.items():
            for batch in hidden & self.batches.keys():
                self.batches[batch].tables.discard(name)

    def batches_of(self, table: str) -> list[str]:
        """Batches whose rows are visible in a table, in order of their first commit."""
        return [name for name, batch in self.batches.items() if table in batch.tables]

    def read(self, table: str) -> DataFrame:
        """A table's visible rows; a table never written has no rows."""
        schema, folder = STORE_SCHEMAS[table], f"{self.path}/{table}"
        dated = "log_date" in schema.fieldNames()
        groups: dict[dt.date | None, list[str]] = {}
        for name in self.batches_of(table):
            batch = self.batches[name]
            groups.setdefault(batch.expired_through if dated else None, []).append(f"{folder}/{WRITE}={batch.folder}")
        parts = []
        for expired_through, paths in groups.items():
            rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.fieldNames())
            parts.append(rows if expired_through is None else rows.where(F.col("log_date") > F.lit(expired_through)))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def logs(self) -> DataFrame:
        return self.read("logs")

    def rollup(self) -> DataFrame:
        """Minute counts, one row per key.

        ``log_date`` (the date of ``bucket_start``) stays a grouping column, so a
        filter on it passes through the aggregate and prunes date partitions.
        """
        return self.read("rollup").groupBy("bucket_start", "service", "level", "log_date").agg(
            F.sum("count").cast("bigint").alias("count")
        )


class LogStore:
    """Log table, minute counts, rejects and reports under one folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    # -- writing ---------------------------------------------------------------

    def write(self, **tables: DataFrame) -> str:
        """Write rows of ``logs``, ``rollup``, ``rejects`` and ``reports`` to a new
        folder, which a commit makes visible.  Dated tables are partitioned by UTC
        date; logs are sorted by time inside files, so that row-group statistics
        prune time ranges."""
        folder = f"w{uuid.uuid4().hex}"
        for name, rows in tables.items():
            columns = STORE_SCHEMAS[name].fieldNames()
            if name == "rollup":
                rows = rows.withColumn("log_date", F.to_date("bucket_start"))
            rows, dated = rows.select(*columns), "log_date" in columns
            if dated:
                rows = clustered(rows, "log_date")
            if name == "logs":
                rows = rows.sortWithinPartitions("log_date", "timestamp")
            rows.write.partitionBy(*(["log_date"] if dated else [])).parquet(f"{self.path}/{name}/{WRITE}={folder}")
        return folder

    def commit(
        self,
        spark: SparkSession,
        batch: str,
        folder: str,
        tables: tuple[str, ...] = tuple(STORE_SCHEMAS),
        replaces: list[str] | tuple[str, ...] = (),
        expired_through: dt.date | None = None,
        last_id: int | None = None,
    ) -> None:
        """Show ``tables`` of a written folder as batch ``batch``, all at once.

        In these tables, the batches named by ``replaces`` go.  Dates up to
        ``expired_through`` go from all earlier batches.  ``last_id`` is an id that
        all later ones must exceed.
        """
        row = (self.snapshot(spark).version + 1, batch, folder, list(tables), list(replaces), expired_through, last_id)
        spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def append(self, batch: str, last_id: int | None = None, **tables: DataFrame) -> None:
        """Write and commit a batch."""
        spark = next(iter(tables.values())).sparkSession
        self.commit(spark, batch, self.write(**tables), tuple(tables), last_id=last_id)

    def compact(self, spark: SparkSession, batch: str, tables: tuple[str, ...] = tuple(STORE_SCHEMAS), partitions: int | None = None) -> list[str]:
        """Write the visible rows of ``tables`` anew as the one batch ``batch``.

        Logs are dealt by date and time, so each file is large and covers a narrow
        time range even for a date that holds most rows; minute counts are folded to
        one row per key.  Readers see the old files or the new ones.  Returns the
        replaced batches.
        """
        seen = self.snapshot(spark)
        if batch in seen.batches:
            raise ValueError(f"batch {batch!r} already exists; compaction needs a new batch id")
        replaced = [name for name, old in seen.batches.items() if old.tables & set(tables)]
        if not replaced:
            return []
        rows = {name: seen.read(name) for name in tables}
        if "rollup" in rows:
            rows["rollup"] = compact_rollup(rows["rollup"])
        folder = self.write(**{name: some for name, some in rows.items() if name != "logs"})
        if "logs" in rows:
            n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
            dealt = rows["logs"].repartitionByRange(n, "log_date", "timestamp").sortWithinPartitions("log_date", "timestamp")
            dealt.write.partitionBy("log_date").parquet(f"{self.path}/logs/{WRITE}={folder}")
        self.commit(spark, batch, folder, tables, replaced)
        return replaced

    def expire(self, spark: SparkSession, batch: str, cutoff: dt.datetime) -> None:
        """Remove logs with a timestamp before ``cutoff`` (UTC), and their counts.

        Earlier dates are only hidden.  Of the cutoff's date, the remaining logs are
        written anew.  So are its counts from the cutoff's minute on, less those of
        the logs removed within that minute.  Doing it again changes nothing.
        """
        seen, day, limit = self.snapshot(spark), cutoff.date(), utc_literal(cutoff)
        minute = truncate_minute(limit)
        logs = seen.logs().where(F.col("log_date") == F.lit(day))
        removed = rollup_minutes(logs.where((F.col("timestamp") >= minute) & (F.col("timestamp") < limit)))
        counts = seen.read("rollup").where((F.col("log_date") == F.lit(day)) & (F.col("bucket_start") >= minute))
        left = counts.select(*ROLLUP_COLUMNS).unionByName(removed.withColumn("count", -F.col("count")))
        folder = self.write(logs=logs.where(F.col("timestamp") >= limit), rollup=compact_rollup(left).where(F.col("count") != 0))
        self.commit(spark, batch, folder, ("logs", "rollup"), expired_through=day)

    # -- reading ---------------------------------------------------------------

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """What is committed now.  Use one snapshot to read tables that must fit."""
        return Snapshot(spark, self.path)

    def logs(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).logs()

    def rollup(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).rollup()

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).read("rejects")

    def reports(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).read("reports")
