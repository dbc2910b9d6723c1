"""Builds stand side by side: a rerun never disturbs who already reads, and writers don't lose each other's changes."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.plans import client_log
from playmart.schemas import PLAYS
from playmart.sources.jdbc import read_jdbc, serving_connection, write_jdbc
from playmart.sources.state import SharedState
from playmart.sources.warehouse import Warehouse


def plays(spark, day, *songids):
    return spark.createDataFrame([(s, *[None] * 9, day) for s in songids], PLAYS)


def test_reader_keeps_the_rows_it_started_from(spark, fresh_warehouse):
    wh = Warehouse(spark, f"{fresh_warehouse}/w")
    wh.overwrite_partitions(plays(spark, "20260501", "a").union(plays(spark, "20260502", "b")), "t", ["20260501", "20260502"])
    before = wh.read("t", PLAYS)
    wh.overwrite_partitions(plays(spark, "20260501", "c"), "t", ["20260501", "20260502"])
    wh.overwrite_partition(plays(spark, "20260503", "d"), "t", "20260503")
    songids = lambda df: sorted(r.songid for r in df.collect())
    assert songids(before) == ["a", "b"]
    assert songids(wh.read("t", PLAYS)) == ["c", "d"]
    assert songids(wh.read("t", PLAYS, ["20260502", "20260503"])) == ["d"]
    assert songids(wh.read("missing", PLAYS)) == []


def test_unpartitioned_table_is_replaced_and_appended_to(spark, fresh_warehouse):
    wh = Warehouse(spark, f"{fresh_warehouse}/w")
    first = wh.overwrite_table(plays(spark, "1", "a"), "t")
    wh.append_table(plays(spark, "1", "b"), "t")
    assert wh.read("t", PLAYS).count() == 2 and wh.read("t", PLAYS, build=first).count() == 1
    wh.overwrite_table(plays(spark, "1", "c"), "t")
    assert [r.songid for r in wh.read("t", PLAYS).collect()] == ["c"]


def test_no_change_of_the_state_is_lost(spark, fresh_warehouse):
    def add(i):
        SharedState(spark, f"{fresh_warehouse}/state").update(lambda s: s.update({str(i): i}))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(add, range(40)))
    assert SharedState(spark, f"{fresh_warehouse}/state").read() == {str(i): i for i in range(40)}


def test_failed_export_leaves_the_old_rows(spark):
    url, props = serving_connection(spark)
    write_jdbc(spark.range(5), url, "exported", props)
    with pytest.raises(Exception):
        write_jdbc(spark.range(9).selectExpr("raise_error('stop') AS id"), url, "exported", props)
    assert read_jdbc(spark, url, "exported", props).count() == 5
    write_jdbc(spark.range(3), url, "exported", props)
    assert sorted(r[0] for r in read_jdbc(spark, url, "exported", props).collect()) == [0, 1, 2]
