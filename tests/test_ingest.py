"""Log ingestion on built lines, and the restart and rerun behaviour of the jobs."""

import os

from pyspark.sql import functions as F

from playmart.operators import logs
from playmart.plans import client_log, users
from playmart.plans.context import JobContext
from playmart.schemas import PLAYS
from tests.conftest import rows_of

# Every payload, id and song name below is made up for the test.
PLAY = '{"songid":"S000000001","mid":7,"optrate_type":"1","uid":100000000001,"consume_type":0,"dur_time":210,"session_id":9,"songname":" R\\tB 歌 ","pkg_id":3,"order_id":""}'
LINES = [
    ("20240101", f"1&7&KTV_SONG_PLAY_REQ&{PLAY}&3.2&1"),                     # play
    ("20240101", f"1&7&KTV_SONG_PLAY_REQ&{PLAY}&3.2&1"),                     # resent copy: kept twice
    ("20240101", f"1&7&KTV_SONG_PLAY_REQ_ACK&{PLAY}&3.2&2"),                 # acknowledgement: archived, not a play
    ("20240101", '1&7&KTV_SONG_PLAY_REQ&{"songid":"S2","uid":null}&3.2&3&&'),  # trailing separators: accepted
    ("20240101", '1&7&KTV_SONG_PLAY_REQ&{"songid":"R&B"}&3.2&4'),           # '&' in payload: 7 fields
    ("20240101", '1&7&KTV_SONG_PLAY_REQ&{"songid":"S3"&3.2&5'),             # truncated JSON
    ("20240101", '1&7&KTV_LOGIN_REQ&{"uid":1}&3.2&6'),                      # other type
    ("20240101", '1&7&ktv_song_play_req&{"songid":"S4"}&3.2&7'),            # case differs: not a play
    ("20240101", ""),                                                       # empty line
    ("20240101", "\x00" * 512),                                             # archive padding
    ("20240101", '1&7&KTV_HEARTBEAT&{"cpu":1}&3.2&'),                       # empty last field: 5 fields
]


def classified(spark):
    return logs.classify_lines(spark.createDataFrame(LINES, "data_dt string, value string"))


def test_every_line_is_accepted_or_rejected(spark):
    c = classified(spark)
    rejects = logs.rejects(c).collect()
    records = logs.log_records(c).collect()
    assert len(rejects) + len(records) == len(LINES)
    assert sorted(r["reason"] for r in rejects) == ["bad_payload"] + ["field_count"] * 4


def test_plays_are_exact_type_with_object_payload(spark):
    rows = logs.plays(classified(spark)).collect()
    assert [r["songid"] for r in rows] == ["S000000001", "S000000001", "S2"]
    first = rows[0]
    assert first["songname"] == " R\tB 歌 " and first["mid"] == "7" and first["optrate_type"] == "1"
    assert first["order_id"] == "" and first["uid"] == "100000000001"
    assert rows[2]["uid"] is None and rows[2]["order_id"] is None


def test_play_like_records_are_flattened(spark):
    records = {r["log_type"]: r["record"] for r in logs.log_records(classified(spark)).collect()}
    assert records["KTV_SONG_PLAY_REQ_ACK"].split("\t")[:2] == ["S000000001", "7"]
    assert records["KTV_LOGIN_REQ"] == '{"uid":1}'
    assert records["ktv_song_play_req"] == '{"songid":"S4"}'


def test_rerun_of_a_day_replaces_it(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    first = rows_of(client_log.ingest_day(spark, tables, "20260610"))
    second = rows_of(client_log.ingest_day(spark, tables, "20260610"))
    assert first == second and sum(first.values()) > 0


def test_writing_a_day_leaves_other_days(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    ctx = JobContext(spark, tables)
    other = rows_of(client_log.ingest_day(spark, tables, "20260609"))
    client_log.ingest_day(spark, tables, "20260610")
    client_log.ingest_day(spark, tables, "20260610")
    kept = ctx.warehouse.read(client_log.PLAYS_TABLE, PLAYS).where(F.col("data_dt") == "20260609")
    assert rows_of(kept) == other and sum(other.values()) > 0


def test_backfill_restart_resumes_without_duplicates(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    ctx = JobContext(spark, tables)
    # A run that stopped after three days.
    client_log.ensure_ingested(ctx, ["20260501", "20260502", "20260503"])
    resumed = rows_of(client_log.ingest_all_days(spark, tables))
    full = rows_of(logs.plays(logs.classify_lines(ctx.client_log)))
    assert resumed == full
    assert rows_of(client_log.ingest_all_days(spark, tables)) == full


def test_nightly_user_run_restart_gives_same_tables(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    first = rows_of(users.nightly_user_job(spark, tables))
    ctx = JobContext(spark, tables)
    ctx.warehouse.forget(users.NIGHTLY_JOB, "seven_day", [ctx.login_day])
    assert rows_of(users.nightly_user_job(spark, tables)) == first
    assert rows_of(users.seven_day_active(spark, tables)) == first


def test_staged_text_round_trip(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    loaded = client_log.load_staged_play_text(spark, tables).collect()
    ingested = client_log.ingest_day(spark, tables).collect()
    plain = [r for r in ingested if "\t" not in (r["songname"] or "")]
    expected = sorted(tuple(v if v is not None else "null" for v in r) for r in plain)
    got = sorted(tuple(r) for r in loaded if tuple(r) in set(expected))
    assert got == expected and os.path.isdir(fresh_warehouse)


def test_passes_are_bounded_by_lines():
    sizes = {"d1": 5, "d2": 5, "d3": 30, "d4": 1, "d5": 1}
    assert client_log.passes(sizes, ["d1", "d2", "d3", "d4", "d5"], 10) == [["d1", "d2"], ["d3"], ["d4", "d5"]]
    assert client_log.passes(sizes, [], 10) == []
    assert client_log.passes(sizes, ["d1", "d2", "d3", "d4", "d5"], 100) == [["d1", "d2", "d3", "d4", "d5"]]


def test_backfill_in_small_passes_equals_one_pass(spark, data_dir, fresh_warehouse):
    tables = f"{data_dir}/sf0.001"
    ctx = JobContext(spark, tables)
    client_log.ensure_ingested(ctx, ctx.log_days, lines_per_pass=500)
    small = rows_of(client_log.stored_plays(ctx))
    assert small == rows_of(logs.plays(logs.classify_lines(ctx.client_log)))
