"""User accounts of the four sign-up channels and the active-user tables.

``user_accounts`` conforms every channel dump to one 17-column layout.  Daily
active users join a day's logins to the accounts; seven-day active users count
each user's active days in a trailing window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.days import day_number, shift_day
from playmart.schemas import ACCOUNT_COLUMNS, USER_ACCOUNTS

# Channel code, channel-id column, user type and which columns the dump carries.
CHANNELS = {
    "users_wechat": {"reg_chnl": "1", "ref_uid": "wx_id", "usr_type": "2", "scores": True, "alipay": False},
    "users_alipay": {"reg_chnl": "2", "ref_uid": "aly_id", "usr_type": None, "scores": True, "alipay": True},
    "users_qq": {"reg_chnl": "3", "ref_uid": "qqid", "usr_type": "2", "scores": True, "alipay": False},
    "users_app": {"reg_chnl": "4", "ref_uid": "app_id", "usr_type": "1", "scores": False, "alipay": False},
}


def conform_channel(df: DataFrame, table: str) -> DataFrame:
    """Map one channel's dump to the shared account layout.

    ``reg_tm`` is ``yyyyMMddHHmmss``: characters 1-8 become ``reg_dt`` and 9-14
    the new ``reg_tm`` (shorter text yields what exists, null stays null).
    """
    spec = CHANNELS[table]
    zero = F.lit(0)
    cols = {
        "uid": F.col("uid"),
        "reg_mid": F.col("reg_mid"),
        "reg_chnl": F.lit(spec["reg_chnl"]),
        "ref_uid": F.col(spec["ref_uid"]),
        "gdr": F.col("gdr"),
        "birthday": F.col("birthday"),
        "msisdn": F.col("msisdn"),
        "loc_id": F.col("loc_id"),
        "log_mde": F.col("log_mde") if spec["scores"] else zero,
        "reg_dt": F.substring("reg_tm", 1, 8),
        "reg_tm": F.substring("reg_tm", 9, 6),
        "usr_exp": F.col("usr_exp"),
        "score": F.col("score") if spec["scores"] else zero,
        "level": F.col("level"),
        "usr_type": F.col("usr_type") if spec["alipay"] else F.lit(spec["usr_type"]),
        "is_cert": F.col("is_cert") if spec["alipay"] else F.lit(None),
        "is_stdnt": F.col("is_stdnt") if spec["alipay"] else F.lit(None),
    }
    return df.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in USER_ACCOUNTS.fields])


def user_accounts(channels: dict[str, DataFrame]) -> DataFrame:
    """All account rows of the four channels, repeats kept."""
    conformed = [conform_channel(df, table) for table, df in channels.items()]
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out


def account_uids(accounts: DataFrame) -> DataFrame:
    """Distinct user ids that have at least one account."""
    return accounts.select("uid").distinct()


#: Logins of one user and day that one task repeats account rows for at a time.
LOGIN_BLOCK = 1000


def daily_active_users(accounts: DataFrame, logins: DataFrame, day) -> DataFrame:
    """Every pair of a login of the day(s) and an account row of the same user.

    ``day`` is one day key or a list of them.  Logins are first counted per
    (user, day), combined map-side so a user with very many logins ships one
    row per task; the counts are joined to the accounts and each account row is
    then repeated once per login.  Only users with more than ``LOGIN_BLOCK`` logins
    are cut into blocks and dealt out first, so no task repeats all their rows;
    all others skip that shuffle.
    """
    days = [day] if isinstance(day, str) else list(day)
    per_user = (
        logins.where(F.col("data_dt").isin(days))
        .groupBy("uid", "data_dt")
        .agg(F.count("*").alias("_n"))
    )
    one, block = F.lit(1).cast("long"), F.lit(LOGIN_BLOCK).cast("long")
    light = accounts.join(per_user.where(F.col("_n") <= LOGIN_BLOCK), "uid").withColumn("_i", F.explode(F.sequence(one, "_n")))
    heavy = accounts.join(per_user.where(F.col("_n") > LOGIN_BLOCK), "uid")
    blocks = heavy.withColumn("_first", F.explode(F.sequence(one, F.col("_n"), block)))
    last = F.least(F.col("_n"), F.col("_first") + LOGIN_BLOCK - 1)
    # a given number of partitions, as adaptive execution would merge blocks, which are small until repeated
    tasks = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition(tasks, "uid", "data_dt", "_first").withColumn("_i", F.explode(F.sequence("_first", last)))
    columns = (*ACCOUNT_COLUMNS, "data_dt")
    return light.select(*columns).unionByName(dealt.select(*columns))


def daily_active_users_intended(accounts: DataFrame, logins: DataFrame, day) -> DataFrame:
    """One row per account row of each user who logged in on the day(s)."""
    days = [day] if isinstance(day, str) else list(day)
    user_days = logins.where(F.col("data_dt").isin(days)).select("uid", "data_dt").distinct()
    return accounts.join(user_days, "uid", "inner").select(*ACCOUNT_COLUMNS, "data_dt")


def distinct_user_days(accounts: DataFrame, logins: DataFrame, day: str, lookback: int = 7) -> DataFrame:
    """Distinct (day, user) pairs in ``[day-lookback, day]`` of users with an account."""
    window = logins.where(F.col("data_dt").between(shift_day(day, -lookback), day))
    pairs = window.select("data_dt", "uid").distinct()
    return pairs.join(account_uids(accounts), "uid", "left_semi").select("data_dt", "uid")


def count_active_days(user_days: DataFrame) -> DataFrame:
    """Active days per user."""
    return user_days.groupBy("uid").agg(F.count("*").alias("numcount"))


def active_user_profiles(counts: DataFrame, day_rows: DataFrame, required_days: int = 7) -> DataFrame:
    """Day rows of users whose active-day count equals ``required_days``.

    The result has one ``uid`` column, then ``numcount``, the other 16 profile
    columns and ``data_dt``.
    """
    qualifying = counts.where(F.col("numcount") == required_days)
    joined = day_rows.join(qualifying, "uid", "inner")
    profile = [c for c in ACCOUNT_COLUMNS if c != "uid"]
    return joined.select(
        "uid", F.col("numcount").cast("bigint").alias("numcount"), *profile, "data_dt"
    )


def seven_day_active_users_from_history(daily_users: DataFrame, day: str, lookback: int = 7, required_days: int = 7) -> DataFrame:
    """Seven-day active users from stored daily active-user partitions."""
    window = daily_users.where(F.col("data_dt").between(shift_day(day, -lookback), day))
    counts = count_active_days(window.select("data_dt", "uid").distinct())
    return active_user_profiles(counts, daily_users.where(F.col("data_dt") == day), required_days)


def activity_streaks(user_days: DataFrame, day: str) -> DataFrame:
    """Longest and current run of consecutive active days per user, up to ``day``.

    Consecutive days share ``day number - position``, so each run is one group
    (gaps and islands).  The window per user holds at most one row per day.
    """
    numbered = user_days.where(F.col("data_dt") <= day).select(
        "uid", "data_dt", day_number(F.col("data_dt")).alias("e")
    )
    by_user = Window.partitionBy("uid").orderBy("e")
    runs = (
        numbered.withColumn("island", F.col("e") - F.row_number().over(by_user))
        .groupBy("uid", "island")
        .agg(F.count("*").alias("n"), F.min("data_dt").alias("first_dt"), F.max("data_dt").alias("last_dt"))
    )
    longest = F.max_by(F.struct("n", "first_dt", "last_dt"), F.struct("n", "last_dt"))
    per_user = runs.groupBy("uid").agg(
        longest.alias("best"),
        F.max(F.when(F.col("last_dt") == day, F.col("n"))).alias("current"),
    )
    return per_user.select(
        "uid",
        F.col("best.n").cast("bigint").alias("longest_streak"),
        F.col("best.first_dt").alias("longest_first_dt"),
        F.col("best.last_dt").alias("longest_last_dt"),
        F.coalesce(F.col("current"), F.lit(0)).cast("bigint").alias("current_streak"),
    )


def logins_without_account(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users who log in but have no account in any channel."""
    per_day = logins.groupBy("uid", "data_dt").agg(F.count("*").alias("n"))
    per_user = per_day.groupBy("uid").agg(
        F.sum("n").cast("bigint").alias("n_logins"),
        F.count("*").cast("bigint").alias("n_days"),
        F.min("data_dt").alias("first_dt"),
        F.max("data_dt").alias("last_dt"),
    )
    return per_user.join(account_uids(accounts), "uid", "left_anti")


def users_in_multiple_channels(accounts: DataFrame) -> DataFrame:
    """Users with accounts in two or more channels."""
    per_channel = accounts.groupBy("uid", "reg_chnl").agg(F.count("*").alias("n"))
    per_user = per_channel.groupBy("uid").agg(
        F.count("*").cast("int").alias("n_channels"),
        F.array_sort(F.collect_list("reg_chnl")).alias("channels"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return per_user.where(F.col("n_channels") >= 2)


def daily_active_by_channel(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct active users per day and channel (a user counts in each of its channels)."""
    user_days = logins.select("data_dt", "uid").distinct()
    channels = accounts.select("uid", "reg_chnl").distinct()
    return (
        user_days.join(channels, "uid", "inner")
        .groupBy("data_dt", "reg_chnl")
        .agg(F.count("*").alias("n_users"))
    )


def registrations_per_day(accounts: DataFrame) -> DataFrame:
    """Account rows and distinct users per registration date text and channel."""
    return accounts.groupBy("reg_dt", "reg_chnl").agg(
        F.count("*").alias("n_accounts"), F.count_distinct("uid").alias("n_users")
    )


def account_conflicts(channels: dict[str, DataFrame]) -> DataFrame:
    """Users whose rows inside one channel's dump are not all identical."""
    parts = []
    for table, df in channels.items():
        spec = CHANNELS[table]
        rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        per_uid = rows.groupBy("uid").agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count("*").cast("bigint").alias("n_distinct"),
            F.count_distinct(spec["ref_uid"]).alias("n_ref_uid"),
        )
        parts.append(per_uid.where(F.col("n_distinct") > 1).select(
            F.lit(spec["reg_chnl"]).alias("reg_chnl"), "uid", "n_rows", "n_distinct", "n_ref_uid"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_logins(logins: DataFrame) -> DataFrame:
    """Per arrival day: logins that happened on an earlier calendar day."""
    login_day = F.to_date(F.col("login_tm").cast("timestamp_ntz"))
    lateness = F.datediff(F.to_date("data_dt", "yyyyMMdd"), login_day)
    return (
        logins.select("data_dt", lateness.alias("days_late"))
        .where(F.col("days_late") > 0)
        .groupBy("data_dt")
        .agg(F.count("*").alias("n_late"), F.max("days_late").cast("int").alias("max_days_late"))
    )


def daily_logins_approx(logins: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact logins and a HyperLogLog estimate of distinct users per day."""
    return logins.groupBy("data_dt").agg(
        F.count("*").alias("n_logins"),
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("n_users_approx"),
    )
