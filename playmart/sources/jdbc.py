"""Serving tables in a relational database, through Spark's JDBC source.

Connection details and credentials are always supplied by the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SERVING_URL_CONF = "spark.playmart.serving.url"
SERVING_DRIVER_CONF = "spark.playmart.serving.driver"

# An in-process database used when no serving database is configured.
EMBEDDED_URL = "jdbc:derby:memory:playmart_serving;create=true"
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


MAX_CONNECTIONS = 16


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    max_connections: int = MAX_CONNECTIONS,
    batch_size: int = 10000,
) -> None:
    """Replace the contents of ``table`` with ``df``, all at once.

    Rows are loaded into a table of their own first: at most ``max_connections``
    tasks write at once, each inserting in batches.  One transaction then
    swaps the contents, so readers never see a half-filled table and a failed load
    leaves the old rows.  The table itself stays, with its indexes and grants.
    """
    spark, props = df.sparkSession, dict(properties or {})
    loaded = f"{table}_{uuid.uuid4().hex[:8]}"
    to_database = lambda rows: rows.write.option("numPartitions", max_connections).option("batchsize", batch_size)
    java_props = spark._jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    if "driver" in props:
        spark._jvm.java.lang.Class.forName(props["driver"])
    try:
        to_database(df).jdbc(url, loaded, properties=props)
        to_database(df.limit(0)).mode("append").jdbc(url, table, properties=props)  # creates a missing table
        connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_props)
        try:
            connection.setAutoCommit(False)
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
            names = ", ".join(f"{quote}{c}{quote}" for c in df.columns)
            swap = connection.createStatement()
            swap.executeUpdate(f"DELETE FROM {table}")
            swap.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {loaded}")
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
    finally:
        _drop_own_table(spark, url, java_props, loaded)


def _drop_own_table(spark: SparkSession, url: str, java_props, table: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        if connection.getMetaData().getTables(None, None, table.upper(), None).next() or connection.getMetaData().getTables(None, None, table, None).next():
            connection.createStatement().executeUpdate(f"DROP TABLE {table}")
    finally:
        connection.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def serving_connection(spark: SparkSession) -> tuple[str, dict]:
    """URL and properties of the serving database named in the session settings.

    ``spark.playmart.serving.url`` (plus ``.driver``, ``.user``, ``.password``)
    name it; without them an in-process embedded database is used, which only
    the current application can see.
    """
    url = spark.conf.get(SERVING_URL_CONF, None)
    if not url:
        return EMBEDDED_URL, {"driver": EMBEDDED_DRIVER}
    props = {}
    for key in ("driver", "user", "password"):
        value = spark.conf.get(f"spark.playmart.serving.{key}", None)
        if value:
            props[key] = value
    return url, props
