"""Shared setup of the jobs: inputs, warehouse and checkpoint folder."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.logs import classify_lines, plays
from playmart.operators.songs import song_dimension
from playmart.operators.users import CHANNELS, user_accounts
from playmart.sources.tables import read_table, resolve_day, spread_small_input
from playmart.sources.warehouse import Warehouse


FILE_FIELDS = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")


class JobContext:
    """Lazy views of the raw inputs plus the warehouse derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.warehouse = Warehouse.for_source(spark, tables_dir)
        self._tables: dict[str, DataFrame] = {}
        _ensure_checkpoint_dir(spark, self.warehouse.path("_checkpoints"))

    def table(self, name: str) -> DataFrame:
        """An input table as it is when first asked for; its files are looked up once per run."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    @cached_property
    def client_log(self) -> DataFrame:
        """Raw log lines, spread over the cluster before parsing when under-split."""
        return spread_small_input(self.table("client_log").select("data_dt", "value"))

    @property
    def logins(self) -> DataFrame:
        return self.table("logins")

    @property
    def songs_raw(self) -> DataFrame:
        return self.table("songs_raw")

    def channels(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CHANNELS}

    def accounts(self) -> DataFrame:
        return user_accounts(self.channels())

    def catalog(self) -> DataFrame:
        """The song dimension computed from the raw catalog."""
        return song_dimension(self.songs_raw)

    def plays(self) -> DataFrame:
        """Plays of every day, derived from the raw client log."""
        return plays(classify_lines(self.client_log))

    def day_versions(self, name: str) -> dict[str, tuple[int, str]]:
        """Rows and version per day of an input table; the version changes when a file that holds the day does.

        Only the day column and file names, sizes and times are read.
        """
        files = self.table(name).groupBy("data_dt", *FILE_FIELDS).count()
        seen = files.groupBy("data_dt").agg(
            F.sum("count").alias("n"), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time", "count")).alias("v")
        )
        return {r["data_dt"]: (r["n"], str(r["v"])) for r in seen.collect() if r["data_dt"] is not None}

    def table_version(self, *names: str) -> str:
        """Version of whole input tables, by their files; one pass over file names, sizes and times."""
        files = reduce(DataFrame.union, (self.table(n).select(*FILE_FIELDS).distinct() for n in names))
        return str(files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0])

    @cached_property
    def _log_versions(self) -> dict[str, tuple[int, str]]:
        return self.day_versions("client_log")

    @cached_property
    def log_day_lines(self) -> dict[str, int]:
        """Lines per day of the client log."""
        return {d: n for d, (n, _) in self._log_versions.items()}

    def log_version(self, days: list[str]) -> dict[str, str]:
        """Version of each of ``days`` in the client log ('' for a day it lacks)."""
        return {d: self._log_versions.get(d, (0, ""))[1] for d in days}

    @cached_property
    def log_days(self) -> list[str]:
        """Sorted days present in the client log."""
        return sorted(self.log_day_lines)

    @cached_property
    def login_versions(self) -> dict[str, tuple[int, str]]:
        """Rows and version per day of the logins."""
        return self.day_versions("logins")

    @cached_property
    def login_days(self) -> list[str]:
        """Sorted days present in the logins."""
        return sorted(self.login_versions)

    @cached_property
    def log_day(self) -> str:
        """The latest day of the client log: the default run day of song jobs."""
        return resolve_day(self.client_log, self.log_days[-1] if self.log_days else None)

    @cached_property
    def login_day(self) -> str:
        """The latest day of the logins: the default run day of user jobs."""
        return resolve_day(self.logins, self.login_days[-1] if self.login_days else None)

    def log_days_between(self, first: str, last: str) -> list[str]:
        return [d for d in self.log_days if first <= d <= last]

    def login_days_between(self, first: str, last: str) -> list[str]:
        return [d for d in self.login_days if first <= d <= last]


def _ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Keep the cluster's ``spark.checkpoint.dir``; set ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or fallback)
