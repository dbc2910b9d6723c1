"""Song catalog jobs: cleaning rules and the song dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import catalog as rules
from playmart.operators.deliveries import catalog_changes, catalog_errors, typed_catalog
from playmart.operators.songs import display_names, song_dimension, song_dimension_v1
from playmart.plans.context import JobContext
from playmart.schemas import SONGS

SONGS_TABLE = "songs"
TYPED_CATALOG_TABLE = "typed_catalog"
CATALOG_ERRORS_TABLE = "catalog_errors"


def album_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album title of every raw catalog row under the current rule."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", F.col("album").alias("album_raw"), rules.album_title(F.col("album")).alias("album_title"))


def album_titles_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album title under the older rule, keeping the title marks."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", F.col("album").alias("album_raw"), rules.album_title_v1(F.col("album")).alias("album_title_v1"))


def post_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post time of every raw catalog row normalised to 'yyyy-MM-dd HH:mm:ss'."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", F.col("post_time").alias("post_time_raw"), rules.post_time(F.col("post_time")).alias("post_time_clean"))


def post_times_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post time under the older rule: only exponent epoch text is converted."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", F.col("post_time").alias("post_time_raw"), rules.post_time_v1(F.col("post_time")).alias("post_time_v1"))


def _singers(spark, tables_dir, rule) -> DataFrame:
    raw = JobContext(spark, tables_dir).songs_raw
    fields = rule(F.col("singer_info"))
    return raw.select("nbr", *[fields[c].alias(c) for c in ("singer1", "singer1id", "singer2", "singer2id")])


def singer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two singers' names and ids from the catalog's singer JSON."""
    return _singers(spark, tables_dir, rules.singer_fields)


def singer_names_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Singer names and ids under the older token rule."""
    return _singers(spark, tables_dir, rules.singer_fields_v1)


def product_type_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-type list text parsed to an int array, up to the first bad token."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", rules.product_types(F.col("prdct_type")).alias("prdct_type"))


def product_type_lists_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-type list under the older rule: empty or bad lists give null."""
    raw = JobContext(spark, tables_dir).songs_raw
    return raw.select("nbr", rules.product_types_v1(F.col("prdct_type")).alias("prdct_type_v1"))


def song_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names under the current and the older fallback rule."""
    return display_names(JobContext(spark, tables_dir).songs_raw)


def rebuild_song_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the song table with the cleaned catalog and return its rows."""
    ctx = JobContext(spark, tables_dir)
    ctx.warehouse.overwrite_table(song_dimension(ctx.songs_raw), SONGS_TABLE)
    return ctx.warehouse.read(SONGS_TABLE, SONGS)


def _load_delivery(ctx: JobContext) -> None:
    delivery = ctx.table("songs_text")
    ctx.warehouse.overwrite_table(typed_catalog(delivery), TYPED_CATALOG_TABLE)
    ctx.warehouse.overwrite_table(catalog_errors(delivery), CATALOG_ERRORS_TABLE)


def load_catalog_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalog's text delivery into a typed table, with bad values in a quarantine; return the table."""
    ctx = JobContext(spark, tables_dir)
    _load_delivery(ctx)
    return ctx.warehouse.read(TYPED_CATALOG_TABLE, typed_catalog(ctx.table("songs_text")).schema)


def delivery_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalog's text delivery and return the quarantine: every value that gave no number, and why."""
    ctx = JobContext(spark, tables_dir)
    _load_delivery(ctx)
    return ctx.warehouse.read(CATALOG_ERRORS_TABLE, catalog_errors(ctx.table("songs_text")).schema)


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that the catalog's text delivery adds, removes or changes, with the columns that differ."""
    ctx = JobContext(spark, tables_dir)
    return catalog_changes(ctx.songs_raw, typed_catalog(ctx.table("songs_text")))


def append_song_table_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalog cleaned under the older rules to the song table.

    Returns the appended rows; a rerun appends them again, as the older job did.
    """
    ctx = JobContext(spark, tables_dir)
    rows = song_dimension_v1(ctx.songs_raw)
    ctx.warehouse.append_table(rows, SONGS_TABLE)
    return rows
