"""Estimated distinct counts stay inside their stated error against exact counts."""

import math

from pyspark.sql import functions as F
from playmart.plans import users
from playmart.plans.context import JobContext


def test_daily_users_estimate_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    logins = JobContext(spark, tables).logins
    exact = {r["data_dt"]: r for r in logins.groupBy("data_dt").agg(F.count("*").alias("n"), F.count_distinct("uid").alias("u")).collect()}
    est = users.daily_active_estimate(spark, tables).collect()
    assert len(est) == len(exact)
    for e in est:
        x = exact[e["data_dt"]]
        assert e["n_logins"] == x["n"]
        assert e["n_users_approx"] >= 0 and abs(e["n_users_approx"] - x["u"]) <= math.ceil(0.02 * x["u"])
