"""Naming results for SQL users."""

from pyspark.sql import DataFrame


def publish_view(df: DataFrame, name: str, scope: str = "session") -> None:
    """Register ``df`` as a view for this session or (``global``) the application."""
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
    elif scope == "session":
        df.createOrReplaceTempView(name)
    else:
        raise ValueError(f"unknown view scope {scope!r}")
