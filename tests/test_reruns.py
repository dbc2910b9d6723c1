"""Reruns after the input changed give what a first run on the changed input gives."""

import pytest

from playmart.operators import logs
from playmart.plans import client_log
from playmart.plans.context import JobContext

SONG = '{"songid":"S%s","uid":"1","order_id":"o","songname":"n"}'


def line(song, kind="KTV_SONG_PLAY_REQ", payload=None):
    return f"1&m&{kind}&{payload or SONG % song}&v&1"


def write_log(spark, folder, rows):
    spark.createDataFrame(rows, "data_dt string, value string").write.mode("overwrite").parquet(f"{folder}/client_log.parquet")


@pytest.mark.parametrize("lines_per_pass", (1, 1000))
def test_rebuilt_days_lose_what_the_log_lost(spark, fresh_warehouse, lines_per_pass):
    """Made-up lines: a day's plays and a record type vanish from the log between two runs."""
    folder = f"{fresh_warehouse}/in"
    spark.conf.set("spark.playmart.ingest.linesPerPass", str(lines_per_pass))
    try:
        write_log(spark, folder, [("20260501", line(1)), ("20260501", line(1, "")), ("20260502", line(2)), ("20260503", line(3))])
        assert client_log.ingest_all_days(spark, folder).count() == 3
        write_log(spark, folder, [("20260501", line(1)), ("20260501", line(4)), ("20260502", line(2, "A" * 300, "x")), ("20260503", line(3))])
        assert sorted(r.songid for r in client_log.ingest_all_days(spark, folder).collect()) == ["S1", "S3", "S4"]
        ctx = JobContext(spark, folder)
        kinds = lambda day: {r.log_type for r in client_log._archived(ctx, day).collect()}
        assert kinds("20260501") == {"KTV_SONG_PLAY_REQ"} and kinds("20260502") == {"A" * 300}
        assert client_log.archived_records_of_type(spark, folder, "20260502", "A" * 300).count() == 1
    finally:
        spark.conf.unset("spark.playmart.ingest.linesPerPass")


def test_empty_type_reads_back_and_text_after_the_object_is_rejected(spark, fresh_warehouse):
    folder = f"{fresh_warehouse}/in"
    write_log(spark, folder, [("20260501", line(1, "", "x")), ("20260501", line(1, payload=SONG % 1 + "rest")), ("20260501", line(2, payload='{"songid":"S2","songname":"two\\nlines"}'))])
    assert client_log.archived_records_of_type(spark, folder, "20260501", "").count() == 1
    assert [r.reason for r in client_log.rejected_lines(spark, folder).collect()] == [logs.REASON_BAD_PAYLOAD]
    assert [r.songname for r in client_log.load_staged_play_text(spark, folder).collect()] == ["two\nlines"]
