"""Active users: as-written and intended windows on a small built scenario."""

from pyspark.sql import functions as F

from playmart.functions.days import shift_day
from playmart.operators.users import (
    active_user_profiles,
    count_active_days,
    daily_active_users,
    daily_active_users_intended,
    distinct_user_days,
    user_accounts,
)

D = "20240130"

ACTIVE_DAYS = {1: range(0, 7), 2: range(0, 8), 3: [0, 1, 2, 4, 5, 6, 7], 4: range(1, 8), 5: range(0, 6)}


def channel_tables(spark, accounts):
    """accounts: list of (uid, table)."""
    shared = "uid bigint, reg_mid bigint, gdr string, birthday string, msisdn string, loc_id int, reg_tm string, usr_exp bigint, level int"
    extra = {
        "users_wechat": "wx_id string, log_mde int, score bigint",
        "users_alipay": "aly_id string, log_mde int, score bigint, usr_type string, is_cert string, is_stdnt string",
        "users_qq": "qqid string, log_mde int, score bigint",
        "users_app": "app_id string",
    }
    out = {}
    for table, cols in extra.items():
        schema = f"{shared}, {cols}"
        n_extra = len(cols.split(","))
        rows = [(uid, 1, "1", "20000101", None, 1, "20240101120000", 5, 1, f"{table}-{uid}") + (None,) * (n_extra - 1)
                for uid, t in accounts if t == table]
        out[table] = spark.createDataFrame(rows, schema)
    return out


def logins_df(spark, rows):
    return spark.createDataFrame(
        [(uid, None, None, d) for uid, d in rows], "uid bigint, mid bigint, login_tm timestamp, data_dt string"
    )


def scenario(spark):
    login_rows = [(u, shift_day(D, -b)) for u, days in ACTIVE_DAYS.items() for b in days]
    login_rows += [(6, D), (6, D), (7, D)]
    accounts = [(u, "users_wechat") for u in range(1, 6)] + [(6, "users_wechat"), (6, "users_qq")]
    return user_accounts(channel_tables(spark, accounts)), logins_df(spark, login_rows)


def qualifying(spark, lookback, intended):
    accounts, logins = scenario(spark)
    counts = count_active_days(distinct_user_days(accounts, logins, D, lookback))
    day_rows = (daily_active_users_intended if intended else daily_active_users)(accounts, logins, D)
    return {r["uid"] for r in active_user_profiles(counts, day_rows, 7).collect()}


def test_seven_day_as_written(spark):
    assert qualifying(spark, 7, intended=False) == {1, 3}


def test_seven_day_intended(spark):
    assert qualifying(spark, 6, intended=True) == {1, 2}


def test_daily_rows_multiply_logins_and_accounts(spark):
    accounts, logins = scenario(spark)
    as_written = daily_active_users(accounts, logins, D).where("uid in (6, 7)").collect()
    intended = daily_active_users_intended(accounts, logins, D).where("uid in (6, 7)").collect()
    assert len([r for r in as_written if r["uid"] == 6]) == 4
    assert len([r for r in intended if r["uid"] == 6]) == 2
    assert not [r for r in as_written + intended if r["uid"] == 7]
    assert {r["reg_chnl"] for r in intended} == {"1", "3"}


def test_profile_has_one_uid_column(spark):
    accounts, logins = scenario(spark)
    counts = count_active_days(distinct_user_days(accounts, logins, D, 7))
    out = active_user_profiles(counts, daily_active_users(accounts, logins, D), 7)
    assert out.columns.count("uid") == 1 and out.columns[:2] == ["uid", "numcount"]
    assert len(out.columns) == 19


def test_activity_streaks(spark):
    from playmart.operators.users import activity_streaks

    # Active days (days before D): user 1 has runs of 3 and 2, the later one ending on D;
    # user 2 two runs of 2 (the later wins the tie) and is inactive on D.
    days = {1: [0, 1, 3, 4, 5], 2: [2, 3, 6, 7]}
    rows = [(shift_day(D, -b), u) for u, bs in days.items() for b in bs]
    user_days = spark.createDataFrame(rows, "data_dt string, uid bigint")
    got = {r["uid"]: tuple(r)[1:] for r in activity_streaks(user_days, D).collect()}
    assert got == {
        1: (3, shift_day(D, -5), shift_day(D, -3), 2),
        2: (2, shift_day(D, -3), shift_day(D, -2), 0),
    }


def test_one_very_active_user_is_spread_over_tasks(spark):
    accounts = user_accounts(channel_tables(spark, [(1, "users_app"), (2, "users_app")]))
    logins = spark.range(1_000_000).selectExpr("1L as uid", f"'{D}' as data_dt")
    rows = daily_active_users(accounts, logins, D)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1_000_000
    assert max(per_task) < 400_000
