"""SQL-registered functions equal the column functions; text archives read back whole."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from playmart.functions.logline import PLAY_TYPE, strip_type_tag
from playmart.operators import logs
from playmart.plans import client_log
from playmart.sources.tables import log_archives, read_log_archives
from tests.conftest import rows_of


def test_strip_type_tag(spark):
    df = spark.createDataFrame([(f"{PLAY_TYPE}\ta\tb",), ("KTV_LOGIN_REQ\t{}",)], "line string")
    assert [r[0] for r in df.select(strip_type_tag(F.col("line"))).collect()] == ["a\tb", "KTV_LOGIN_REQ\t{}"]


def test_gzip_archives_round_trip(spark, data_dir, fresh_warehouse):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(f"{data_dir}/sf0.001/client_log.parquet").where(
        F.col("data_dt").isin("20260601", "20260602")
    )
    for day in ("20260601", "20260602"):
        lines = [r[0] for r in source.where(F.col("data_dt") == day).select("value").collect()]
        with gzip.open(os.path.join(root, f"clientlog-{day}.log.gz"), "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    archives = log_archives(spark, root)
    read_back = read_log_archives(spark, [path for _, _, path in archives.values()])
    plays = rows_of(logs.plays(logs.classify_lines(source)))
    assert rows_of(logs.plays(logs.classify_lines(read_back))) == plays
    assert rows_of(client_log.ingest_archives(spark, root)) == plays
    with gzip.open(archives["20260601"][2].removeprefix("file:"), "at", encoding="utf-8", newline="\n") as fh:
        fh.write(f"1&m&{PLAY_TYPE}&{{\"songid\":\"late\"}}&v&1\n")
    assert rows_of(client_log.ingest_archives(spark, root)).total() == plays.total() + 1
