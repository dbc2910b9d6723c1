"""Physical plans: day filters prune partitions, no Python runs inside the jobs."""

import pytest

from playmart.plans import catalog, client_log, users
from playmart.plans.context import JobContext
from playmart.schemas import PLAYS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    client_log.ingest_all_days(spark, tables)
    ctx = JobContext(spark, tables)
    df = ctx.warehouse.read_partition(client_log.PLAYS_TABLE, PLAYS, "20260610")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(data_dt" in text and "20260610" in text


@pytest.mark.parametrize(
    "job",
    [catalog.album_titles, catalog.post_times, client_log.play_payload_fields,
     users.accounts_table, users.user_days],
)
def test_no_python_in_plans(spark, data_dir, fresh_warehouse, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = users.accounts_table(spark, f"{data_dir}/sf0.001").select("uid", "reg_chnl")
    text = plan_text(df)
    assert "ReadSchema: struct<uid:bigint>" in text


def test_each_line_is_split_and_parsed_once(spark, data_dir):
    from pyspark.sql import functions as F

    from playmart.operators import logs

    lines = spark.read.parquet(f"{data_dir}/sf0.001/client_log.parquet")
    text = plan_text(logs.plays(logs.classify_lines(lines)).where(F.col("data_dt") == "20260610"))
    assert text.count("from_json(") == 1
    assert text.count("regexp_replace(") == 1
    assert "PushedFilters: [IsNotNull(data_dt), EqualTo(data_dt,20260610)]" in text
