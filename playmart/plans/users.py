"""User jobs: merged accounts, daily and seven-day active users, the nightly user run.

Daily active users are stored one ``data_dt`` partition per day in
``daily_users``; the seven-day job reads that history and replaces the
serving table of seven-day active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.days import shift_day
from playmart.operators import users as ops
from playmart.operators.users import CHANNELS
from playmart.plans.context import JobContext
from playmart.schemas import ACTIVE_USERS, DAILY_USERS
from playmart.sources.jdbc import serving_connection, write_jdbc

DAILY_USERS_TABLE = "daily_users"
DAILY_USERS_INTENDED_TABLE = "daily_users_intended"
ACTIVE_USERS_TABLE = "active_users"
ACTIVE_USERS_INTENDED_TABLE = "active_users_intended"
SERVING_ACTIVE_TABLE = "user_7days_active"
SERVING_ACTIVE_INTENDED_TABLE = "user_7days_active_intended"
DAILY_JOB = "daily_users"
NIGHTLY_JOB = "nightly_user_run"
#: Days whose partitions are built and recorded together.
DAYS_PER_PASS = 31


def accounts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four channels' accounts in one 17-column layout."""
    return JobContext(spark, tables_dir).accounts()


def _store_daily(ctx: JobContext, days: list[str], table: str = DAILY_USERS_TABLE, build=ops.daily_active_users) -> None:
    rows = build(ctx.accounts(), ctx.logins, days)
    ctx.warehouse.overwrite_partitions(rows, table, days)


def _daily_versions(ctx: JobContext, days: list[str]) -> dict[str, str]:
    """Version of what each day's active users are built from: the accounts and the day's logins."""
    accounts, logins = ctx.table_version(*CHANNELS), ctx.login_versions
    return {d: f"{accounts}|{logins.get(d, (0, ''))[1]}" for d in days}


def _replace_daily(ctx: JobContext, day: str) -> None:
    _store_daily(ctx, [day])
    ctx.warehouse.mark_finished(DAILY_JOB, "daily", [day], _daily_versions(ctx, [day]))


def daily_active(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Replace and return the day's active-user rows: every login paired with every account."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    _replace_daily(ctx, day)
    return ctx.warehouse.read_partition(DAILY_USERS_TABLE, DAILY_USERS, day)


def daily_active_intended(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Replace and return the day's active-user rows: one per account of each active user."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    _store_daily(ctx, [day], DAILY_USERS_INTENDED_TABLE, ops.daily_active_users_intended)
    return ctx.warehouse.read_partition(DAILY_USERS_INTENDED_TABLE, DAILY_USERS, day)


def ensure_daily(ctx: JobContext, days: list[str]) -> None:
    """Build the daily partitions of ``days`` that are missing or whose logins or accounts changed.

    Days are built and recorded ``DAYS_PER_PASS`` at a time, so a stopped run keeps what it finished.
    """
    stored, now = ctx.warehouse.versions(DAILY_JOB, "daily"), _daily_versions(ctx, days)
    todo = sorted(d for d in days if stored.get(d) != now[d])
    for first in range(0, len(todo), DAYS_PER_PASS):
        some = todo[first : first + DAYS_PER_PASS]
        _store_daily(ctx, some)
        ctx.warehouse.mark_finished(DAILY_JOB, "daily", some, now)


def daily_active_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active-user partitions for every day of the logins; restarts resume."""
    ctx = JobContext(spark, tables_dir)
    days = ctx.login_days
    ensure_daily(ctx, days)
    return ctx.warehouse.read(DAILY_USERS_TABLE, DAILY_USERS, days)


def user_days(spark: SparkSession, tables_dir: str, day: str | None = None, lookback: int = 7) -> DataFrame:
    """Distinct (day, user) pairs of users with an account in the trailing window."""
    ctx = JobContext(spark, tables_dir)
    return ops.distinct_user_days(ctx.accounts(), ctx.logins, day or ctx.login_day, lookback)


def active_day_counts(spark: SparkSession, tables_dir: str, day: str | None = None, lookback: int = 7) -> DataFrame:
    """Active days per user in the trailing window."""
    return ops.count_active_days(user_days(spark, tables_dir, day, lookback))


def _publish_active(ctx: JobContext, rows: DataFrame, day: str, table: str, serving_table: str) -> DataFrame:
    ctx.warehouse.overwrite_partition(rows, table, day)
    stored = ctx.warehouse.read_partition(table, ACTIVE_USERS, day)
    url, props = serving_connection(ctx.spark)
    write_jdbc(stored, url, serving_table, props)
    return stored


def seven_day_active(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Users active on exactly 7 of the 8 dates ending on the day, with their day rows.

    Stored, then published to the serving table from what was stored.
    """
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    accounts, logins = ctx.accounts(), ctx.logins
    counts = ops.count_active_days(ops.distinct_user_days(accounts, logins, day, 7))
    rows = ops.active_user_profiles(counts, ops.daily_active_users(accounts, logins, day), 7)
    return _publish_active(ctx, rows, day, ACTIVE_USERS_TABLE, SERVING_ACTIVE_TABLE)


def seven_day_active_intended(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Users active on each of the 7 dates ending on the day, one row per account."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    accounts, logins = ctx.accounts(), ctx.logins
    counts = ops.count_active_days(ops.distinct_user_days(accounts, logins, day, 6))
    rows = ops.active_user_profiles(counts, ops.daily_active_users_intended(accounts, logins, day), 7)
    return _publish_active(ctx, rows, day, ACTIVE_USERS_INTENDED_TABLE, SERVING_ACTIVE_INTENDED_TABLE)


def activity_streak_lengths(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Per user with an account: longest run of consecutive active days up to the day
    (the latest such run on ties), and the run ending on the day (0 if inactive)."""
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    accounts, logins = ctx.accounts(), ctx.logins
    user_days = logins.select("data_dt", "uid").distinct().join(ops.account_uids(accounts), "uid", "left_semi")
    return ops.activity_streaks(user_days, day)


def unmatched_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who log in without an account in any channel."""
    ctx = JobContext(spark, tables_dir)
    return ops.logins_without_account(ctx.logins, ctx.accounts())


def multi_channel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with accounts in two or more channels."""
    return ops.users_in_multiple_channels(JobContext(spark, tables_dir).accounts())


def active_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per day and channel."""
    ctx = JobContext(spark, tables_dir)
    return ops.daily_active_by_channel(ctx.logins, ctx.accounts())


def registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows and users per registration date text and channel."""
    return ops.registrations_per_day(JobContext(spark, tables_dir).accounts())


def conflicting_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with differing rows inside one channel's dump."""
    return ops.account_conflicts(JobContext(spark, tables_dir).channels())


def late_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the logins that happened on an earlier day."""
    return ops.late_logins(JobContext(spark, tables_dir).logins)


def daily_active_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact logins and estimated distinct users per day."""
    return ops.daily_logins_approx(JobContext(spark, tables_dir).logins)


def nightly_user_job(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The daily user chain for the day.

    A restart after a stop redoes only unfinished steps; after a run that ended well, the next starts anew.

    1. build the missing daily partitions of ``[day-7, day]`` and always the day;
    2. count each user's active days from the stored partitions, keep exactly 7,
       store the day's qualifying rows and replace the serving table.
    """
    ctx = JobContext(spark, tables_dir)
    day = day or ctx.login_day
    wh = ctx.warehouse
    done = wh.steps_of_open_run(NIGHTLY_JOB, day, "seven_day")
    window = ctx.login_days_between(shift_day(day, -7), day)
    if "daily" not in done:
        ensure_daily(ctx, [d for d in window if d != day])
        _replace_daily(ctx, day)
        wh.mark_finished(NIGHTLY_JOB, "daily", [day])
    if "seven_day" not in done:
        history = wh.read(DAILY_USERS_TABLE, DAILY_USERS, window)
        rows = ops.seven_day_active_users_from_history(history, day)
        _publish_active(ctx, rows, day, ACTIVE_USERS_TABLE, SERVING_ACTIVE_TABLE)
        wh.mark_finished(NIGHTLY_JOB, "seven_day", [day])
    return wh.read_partition(ACTIVE_USERS_TABLE, ACTIVE_USERS, day)
