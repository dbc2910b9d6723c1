"""Client log jobs: daily ingestion into plays, quarantine and the by-type archive.

Ingestion classifies each line once; the classified day is persisted and
three outputs are written from it: the ``plays`` partition, the quarantine
(``client_log_rejects``) and the archive of accepted records (``log_records``,
one folder per record type).  A rerun of a day replaces all three.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.logline import PLAY_TYPE
from playmart.operators import logs
from playmart.plans.context import JobContext
from playmart.schemas import LOG_RECORDS, PLAYS
from playmart.sources.tables import log_archives, read_log_archives
from playmart.sources.text import read_staged_text, write_delimited_text

PLAYS_TABLE = "plays"
REJECTS_TABLE = "client_log_rejects"
ARCHIVE_TABLE = "log_records"
STAGED_TABLE = "staged_plays"
TEXT_LOADED_TABLE = "plays_from_text"
INGEST_JOB = "ingest_client_log"


# ---- row-level views of the raw log ---------------------------------------

def split_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its '&'-separated fields and their count."""
    return logs.split_lines(JobContext(spark, tables_dir).client_log)


def lines_with_six_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that ingestion accepts."""
    return logs.accepted_lines(JobContext(spark, tables_dir).client_log)


def types_and_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines reduced to record type and payload."""
    return logs.type_and_payload(JobContext(spark, tables_dir).client_log)


def play_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten play fields of every play-like record (plays and acknowledgements)."""
    return logs.play_events(logs.classify_lines(JobContext(spark, tables_dir).client_log))


def rejected_lines(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Every rejected line with its reason, for one day or (by default) all days."""
    lines = JobContext(spark, tables_dir).client_log
    if day is not None:
        lines = lines.where(F.col("data_dt") == day)
    return logs.rejects(logs.classify_lines(lines))


def log_type_count(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Number of distinct record types among a day's accepted lines."""
    ctx = JobContext(spark, tables_dir)
    return logs.count_log_types(ctx.client_log, day or ctx.log_day)


def log_type_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct lines per day and record type, rejected shapes under null."""
    return logs.log_type_daily_counts(JobContext(spark, tables_dir).client_log)


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts seen more than once, within a day's file or across files."""
    return logs.repeated_log_lines(JobContext(spark, tables_dir).client_log)


# ---- ingestion --------------------------------------------------------------

def ingest_days(ctx: JobContext, days: list[str]) -> None:
    """Ingest ``days`` of the raw log in one pass: plays, quarantine and archive, each day replaced."""
    if days:
        _store_lines(ctx, ctx.client_log.where(F.col("data_dt").isin(days)), days, ctx.log_version(days))


def _store_lines(ctx: JobContext, lines: DataFrame, days: list[str], versions: dict[str, str]) -> None:
    """Classify the lines of ``days`` once and replace those days' plays, quarantine and archive."""
    wh = ctx.warehouse
    classified = logs.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.overwrite_partitions(logs.plays(classified), PLAYS_TABLE, days)
        wh.overwrite_partitions(logs.rejects(classified), REJECTS_TABLE, days)
        records = logs.log_records(classified).withColumn("type_key", type_key(F.col("log_type")))
        wh.overwrite_partitions(records, ARCHIVE_TABLE, days, ("type_key",))
    finally:
        classified.unpersist()
    wh.mark_finished(INGEST_JOB, "ingest", days, versions)


def type_key(log_type: Column) -> Column:
    """Folder name of a record type in the archive: of one length, whatever the type holds."""
    return F.md5(log_type.cast("binary"))


LINES_PER_PASS = 200_000_000
LINES_PER_PASS_CONF = "spark.playmart.ingest.linesPerPass"


def passes(day_lines: dict[str, int], days: list[str], lines_per_pass: int) -> list[list[str]]:
    """Group consecutive days into passes of at most ``lines_per_pass`` lines.

    A day larger than the limit forms a pass of its own.
    """
    out, current, size = [], [], 0
    for d in days:
        n = day_lines.get(d, 0)
        if current and size + n > lines_per_pass:
            out.append(current)
            current, size = [], 0
        current.append(d)
        size += n
    if current:
        out.append(current)
    return out


def ensure_ingested(ctx: JobContext, days: list[str], lines_per_pass: int | None = None) -> None:
    """Ingest the days of ``days`` that no earlier run finished, or whose files changed since.

    Missing days are processed in passes of at most ``lines_per_pass`` raw
    lines (``spark.playmart.ingest.linesPerPass``): one pass classifies its
    days once, persisted while its three outputs are written, so what is
    persisted stays bounded however long the backfill, small inputs go in a
    single pass, and a restart loses at most one pass of work.
    """
    if lines_per_pass is None:
        lines_per_pass = int(ctx.spark.conf.get(LINES_PER_PASS_CONF, str(LINES_PER_PASS)))
    stored, now = ctx.warehouse.versions(INGEST_JOB, "ingest"), ctx.log_version(days)
    todo = [d for d in days if stored.get(d) != now[d]]
    for batch in passes(ctx.log_day_lines, todo, lines_per_pass):
        ingest_days(ctx, batch)


def stored_plays(ctx: JobContext, days: list[str] | None = None) -> DataFrame:
    """Ingested plays of ``days``, or of every day."""
    return ctx.warehouse.read(PLAYS_TABLE, PLAYS, days)


def all_ingested(ctx: JobContext, days: list[str]) -> bool:
    """Whether the stored plays of ``days`` come from the log as it is now."""
    stored, now = ctx.warehouse.versions(INGEST_JOB, "ingest"), ctx.log_version(days)
    return all(stored.get(d) == now[d] for d in days)


def ingest_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Ingest one day (default: the latest) and return its stored plays."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.log_day
    ingest_days(ctx, [day])
    return stored_plays(ctx, [day])


def ingest_all_days(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Ingest every day of the raw log not ingested yet; return all stored plays.

    Unfinished and changed days are processed a few days per pass, so a restart
    after a stop redoes exactly those.
    """
    ctx = JobContext(spark, tables_dir)
    days = ctx.log_days
    if rebuild:
        ctx.warehouse.forget(INGEST_JOB, "ingest", days)
    ensure_ingested(ctx, days)
    return stored_plays(ctx, days)


#: Bytes of compressed archives that one pass reads.
ARCHIVE_BYTES_PER_PASS = 20_000_000_000


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the daily archives in ``folder``, the form in which the log arrives; return all stored plays.

    Each archive replaces its day.  Those that an earlier run ingested and that
    haven't changed since are left alone.
    """
    ctx = JobContext(spark, folder)
    archives = log_archives(spark, folder)
    stored = ctx.warehouse.versions(INGEST_JOB, "ingest")
    todo = sorted(d for d, (_, version, _) in archives.items() if stored.get(d) != version)
    for days in passes({d: a[0] for d, a in archives.items()}, todo, ARCHIVE_BYTES_PER_PASS):
        lines = read_log_archives(spark, [archives[d][2] for d in days])
        _store_lines(ctx, lines, days, {d: archives[d][1] for d in days})
    return stored_plays(ctx, sorted(archives))


def archive_records(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Ingest a day and return its archived records (one folder per type)."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.log_day
    ingest_days(ctx, [day])
    return _archived(ctx, day)


def _archived(ctx: JobContext, day: str, log_type: str | None = None) -> DataFrame:
    records = ctx.warehouse.read_partition(ARCHIVE_TABLE, LOG_RECORDS, day)
    if log_type is not None:  # the first condition prunes folders
        records = records.where((F.col("type_key") == type_key(F.lit(log_type))) & (F.col("log_type") == log_type))
    return records.select("data_dt", "log_type", "record")


def archived_records_of_type(
    spark: SparkSession, tables_dir: str, day: str | None = None, log_type: str = PLAY_TYPE
) -> DataFrame:
    """Read back the archived records of one exact type for a day.

    The day is ingested first if no earlier run finished it; the type filter
    prunes the archive to that type's folder.
    """
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.log_day
    ensure_ingested(ctx, [day])
    return _archived(ctx, day, log_type)


# ---- text staging ------------------------------------------------------------

def stage_plays_as_text(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Write a day's plays as tab-separated text lines and return the lines written."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.log_day
    day_plays = logs.plays(logs.classify_lines(ctx.client_log.where(F.col("data_dt") == day)))
    ctx.warehouse.replace_partition(STAGED_TABLE, day, lambda path: write_delimited_text(logs.staged_play_lines(day_plays), path))
    return read_staged_text(spark, ctx.warehouse.partition_folder(STAGED_TABLE, day)).select(F.lit(day).alias("data_dt"), F.col("value").alias("line"))


def load_staged_play_text(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Load a day's staged play text into a typed plays partition and return it.

    Text is staged first when missing.  The loaded rows go to their own table,
    since staged text writes missing values as the text 'null'.
    """
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.log_day
    if not ctx.warehouse.partition_folder(STAGED_TABLE, day):
        stage_plays_as_text(spark, tables_dir, day)
    staged = read_staged_text(spark, ctx.warehouse.partition_folder(STAGED_TABLE, day))
    ctx.warehouse.overwrite_partition(logs.plays_from_staged_lines(staged, day), TEXT_LOADED_TABLE, day)
    return ctx.warehouse.read_partition(TEXT_LOADED_TABLE, PLAYS, day)

