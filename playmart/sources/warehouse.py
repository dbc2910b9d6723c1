"""A path-based warehouse of Parquet tables whose builds stand side by side.

Every write of a table goes to a new folder ``<root>/<table>/build=<id>``, and the
table's state says which folders count: one per day for tables partitioned by
``data_dt``.  So a rerun of a day replaces it for later readers, while a job that
already reads the earlier build ends with the rows it started from.  Nothing is
deleted here; builds that no state names any more can be cleared while no job runs.

A small run ledger (``<root>/_ledger/<job>``) records finished steps so that a stopped job, when
restarted, redoes only the steps that did not finish; each entry names the version
of the input it was built from, so a changed input is built again.

The root should be a shared, durable location (the cluster's warehouse or an
object store), never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.sources.state import SharedState

WAREHOUSE_CONF = "spark.playmart.warehouse"


class Warehouse:
    """Tables under one root path, with partition-level replace semantics."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        """The warehouse that holds what the jobs derive from ``tables_dir``.

        Its base is ``spark.playmart.warehouse`` when set, else a ``playmart``
        folder in the session's SQL warehouse; each input folder gets its own
        sub-folder, so tables derived from different inputs never mix.
        """
        base = spark.conf.get(WAREHOUSE_CONF, None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/playmart"
        label = re.sub(r"[^A-Za-z0-9_.-]+", "_", tables_dir.rstrip("/").split("/")[-1])
        digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{base.rstrip('/')}/{label}-{digest}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---- builds ----------------------------------------------------------

    def _builds(self, table: str) -> SharedState:
        """Per day the folder that counts (null: no rows); under '' the folders of an unpartitioned table."""
        return SharedState(self.spark, f"{self.path(table)}/_builds")

    @staticmethod
    def _new_build() -> str:
        return f"build={time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"

    def replace_partition(self, table: str, day: str, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder, which then is partition ``day`` of ``table``."""
        folder = f"{self._new_build()}/data_dt={day}"
        write(f"{self.path(table)}/{folder}")
        self._builds(table).update(lambda days: days.update({day: folder}))

    def partition_folder(self, table: str, day: str) -> str | None:
        """Path of the build that counts for ``day``; None when there is none."""
        folder = self._builds(table).read().get(day)
        return folder and f"{self.path(table)}/{folder}"

    def table_folders(self, table: str) -> list[str]:
        """Paths of the builds that make up an unpartitioned table."""
        return [f"{self.path(table)}/{folder}" for folder in self._builds(table).read().get("", [])]

    # ---- writes ----------------------------------------------------------

    def overwrite_partition(self, df: DataFrame, table: str, day: str) -> None:
        """Replace partition ``day`` of ``table`` with ``df``; other partitions stay."""
        self.replace_partition(table, day, df.drop("data_dt").write.parquet)

    def overwrite_partitions(self, df: DataFrame, table: str, days: list[str], extra_partition_cols: tuple = ()) -> None:
        """Replace the partitions ``days`` of ``table`` with ``df``, one day or many alike.

        A day that ``df`` has no rows for is empty afterwards.  Rows are rebalanced on
        the partition columns first: each partition is written by few tasks (few
        files), and adaptive execution splits a partition that is too large
        across several tasks.
        """
        cols, build = ("data_dt", *extra_partition_cols), self._new_build()
        target = f"{self.path(table)}/{build}"
        df.hint("rebalance", *cols).write.partitionBy(*cols).parquet(target)
        written = set(folder_names(self.spark, target))
        folders = {d: f"{build}/data_dt={d}" if f"data_dt={d}" in written else None for d in days}
        self._builds(table).update(lambda known: known.update(folders))

    def overwrite_table(self, df: DataFrame, table: str) -> str:
        """Replace a whole unpartitioned table; returns the name of the new build."""
        build = self._new_build()
        df.write.parquet(f"{self.path(table)}/{build}")
        self._builds(table).update(lambda known: known.update({"": [build]}))
        return build

    def append_table(self, df: DataFrame, table: str) -> None:
        """Append rows to an unpartitioned table; a rerun adds them again."""
        build = self._new_build()
        df.write.parquet(f"{self.path(table)}/{build}")
        self._builds(table).update(lambda known: known.update({"": [*known.get("", []), build]}))

    # ---- reads -----------------------------------------------------------

    def read(self, table: str, schema: StructType, days: list[str] | None = None, build: str | None = None) -> DataFrame:
        """Scan a table with a fixed schema; a missing table reads as empty.

        ``days`` names the only partitions to look at, ``build`` the only build of an unpartitioned table.
        """
        known = self._builds(table).read()
        parts = known if days is None else days
        folders = [build] if build else [*known.get("", []), *(known[d] for d in sorted(parts) if d and known.get(d))]
        if not folders:
            return empty_frame(self.spark, schema)
        root = self.path(table)
        rows = self.spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{f}" for f in folders))
        return rows.select(*schema.names)

    def read_partition(self, table: str, schema: StructType, day: str) -> DataFrame:
        """Rows of one partition; no other is looked at."""
        return self.read(table, schema, [day]).where(F.col("data_dt") == day)

    # ---- run ledger ------------------------------------------------------

    def _ledger(self, job: str) -> SharedState:
        """Per step and day: the input version it last finished with, and when."""
        return SharedState(self.spark, self.path(f"_ledger/{job}"))

    def finished(self, job: str) -> set[tuple[str, str]]:
        """(step, day) pairs that ``job`` has completed."""
        return {(step, day) for step, days in self._ledger(job).read().items() for day in days}

    def versions(self, job: str, step: str) -> dict[str, str]:
        """Per day the input version that ``step`` last finished with."""
        return {day: version for day, (version, _) in self._ledger(job).read().get(step, {}).items()}

    def steps_of_open_run(self, job: str, day: str, last_step: str) -> dict[str, str]:
        """Steps of ``day`` that finished since ``last_step`` last did, with their versions: none when the last run ended well."""
        latest = {step: days[day] for step, days in self._ledger(job).read().items() if day in days}
        ended = latest.get(last_step, (None, 0))[1]
        return {step: version for step, (version, at) in latest.items() if at > ended}

    def mark_finished(self, job: str, step: str, days: list[str], versions: dict[str, str] | None = None) -> None:
        """Record that ``step`` finished for ``days`` (called after the data is written), and from which input version."""
        now = {d: ((versions or {}).get(d), time.time()) for d in days}
        if now:
            self._ledger(job).update(lambda steps: steps.setdefault(step, {}).update(now))

    def forget(self, job: str, step: str, days: list[str]) -> None:
        """Mark ``step`` of ``days`` as not finished, so the next run redoes it."""
        self._ledger(job).update(lambda steps: [steps.get(step, {}).pop(d, None) for d in days])


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame with ``schema`` and no rows, built without any Python-side data."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
