"""Delimited text staging: headerless tab-separated lines in a folder."""

from pyspark.sql import DataFrame, SparkSession

#: A record separator and a line feed.
LINE_END = "\x1e\n"


def write_delimited_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of ``column`` to a new folder.

    Only the separator written here ends a line, so values may hold line breaks.
    """
    lines.select(column).write.option("lineSep", LINE_END).text(path)


def read_staged_text(spark: SparkSession, path: str) -> DataFrame:
    """Read staged lines back as a ``value`` column."""
    return spark.read.option("lineSep", LINE_END).text(path)
