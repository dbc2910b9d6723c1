"""Reading the raw input tables.

Inputs are Parquet files named ``<table>.parquet`` under one folder (local
path or any Hadoop-compatible URI).  Reads stay lazy so that Catalyst prunes
columns and pushes filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "client_log", "songs_raw", "users_wechat", "users_alipay", "users_qq",
    "users_app", "logins", "songs_text",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives as fewer partitions than the session's parallelism.

    An unsplittable file (one compressed archive a day, one Parquet row group)
    is read by a single task, which would then do all the parsing alone.  A
    round-robin repartition spreads the lines first.  Inputs that already come
    in many splits, as on a cluster, are returned unchanged, so no shuffle is
    added there.  Filters still reach the scan through the repartition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def resolve_day(df: DataFrame, day: str | None, column: str = "data_dt") -> str:
    """The run day: ``day`` when given, else the latest day key present in ``df``.

    The fallback is a single global ``max`` aggregate, so it stays distributed.
    """
    if day is not None:
        return day
    latest = df.agg(F.max(column).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("no day given and the input holds no day")
    return latest


def log_archives(spark: SparkSession, folder: str) -> dict[str, tuple[int, str, str]]:
    """Size, version and path of each daily archive in ``folder``; its name holds the day as ``yyyyMMdd``.

    Only names, sizes and times are read.
    """
    day = F.regexp_extract(F.element_at(F.split("path", "/"), -1), "[0-9]{8}", 0)
    files = spark.read.format("binaryFile").load(folder).select("path", "length", F.hash("path", "length", "modificationTime").alias("v"), day.alias("day"))
    return {r["day"]: (r["length"], str(r["v"]), r["path"]) for r in files.where("day <> ''").collect()}


def read_log_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``data_dt, value``: the lines of daily text archives, with the day from each archive's name.

    Compressed files (``.gz``, ``.bz2``, ...) are decompressed by Spark's text
    source; a gzip file is read by one task, so the lines are spread before
    parsing (:func:`spread_small_input`).
    """
    day = F.regexp_extract("_metadata.file_name", "[0-9]{8}", 0)
    return spread_small_input(spark.read.text(paths).select(day.alias("data_dt"), "value"))
