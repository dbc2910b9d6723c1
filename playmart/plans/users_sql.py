"""Reference SQL (DuckDB dialect) for the user jobs.

Views named after the raw tables (the four channel tables and ``logins``)
must exist.  The run day defaults to the latest day of the logins.
"""

LOGIN_DAY = "(SELECT max(data_dt) FROM logins)"


def _minus(n: int) -> str:
    return f"strftime(strptime({LOGIN_DAY}, '%Y%m%d') - INTERVAL {n} DAY, '%Y%m%d')"


_SHARED = "uid, reg_mid, {chnl} AS reg_chnl, {ref} AS ref_uid, gdr, birthday, msisdn, loc_id"
_TIMES = "substr(reg_tm, 1, 8) AS reg_dt, substr(reg_tm, 9, 6) AS reg_tm, usr_exp"

ACCOUNTS_CTE = f"""
accounts AS (
  SELECT {_SHARED.format(chnl="'1'", ref='wx_id')}, log_mde, {_TIMES}, score, level,
         '2' AS usr_type, CAST(NULL AS VARCHAR) AS is_cert, CAST(NULL AS VARCHAR) AS is_stdnt FROM users_wechat
  UNION ALL
  SELECT {_SHARED.format(chnl="'2'", ref='aly_id')}, log_mde, {_TIMES}, score, level,
         usr_type, is_cert, is_stdnt FROM users_alipay
  UNION ALL
  SELECT {_SHARED.format(chnl="'3'", ref='qqid')}, log_mde, {_TIMES}, score, level,
         '2', NULL, NULL FROM users_qq
  UNION ALL
  SELECT {_SHARED.format(chnl="'4'", ref='app_id')}, 0, {_TIMES}, 0, level,
         '1', NULL, NULL FROM users_app
)"""

_PROFILE = (
    "reg_mid, reg_chnl, ref_uid, gdr, birthday, msisdn, loc_id, log_mde, reg_dt, reg_tm, "
    "usr_exp, score, level, usr_type, is_cert, is_stdnt"
)
_ACCOUNT = "a.uid, " + ", ".join("a." + c for c in _PROFILE.split(", "))

ACCOUNTS = f"WITH {ACCOUNTS_CTE} SELECT * FROM accounts"

DAILY_ACTIVE = f"""WITH {ACCOUNTS_CTE}
SELECT {_ACCOUNT}, l.data_dt FROM logins l JOIN accounts a ON a.uid = l.uid WHERE l.data_dt = {LOGIN_DAY}
"""

DAILY_ACTIVE_INTENDED = f"""WITH {ACCOUNTS_CTE}
SELECT {_ACCOUNT}, {LOGIN_DAY} AS data_dt FROM accounts a
WHERE a.uid IN (SELECT uid FROM logins WHERE data_dt = {LOGIN_DAY})
"""

DAILY_ACTIVE_ALL_DAYS = f"""WITH {ACCOUNTS_CTE}
SELECT {_ACCOUNT}, l.data_dt FROM logins l JOIN accounts a ON a.uid = l.uid
"""


def user_days_sql(lookback: int) -> str:
    return f"""WITH {ACCOUNTS_CTE}
SELECT DISTINCT data_dt, uid FROM logins
WHERE data_dt BETWEEN {_minus(lookback)} AND {LOGIN_DAY} AND uid IN (SELECT uid FROM accounts)
"""


USER_DAYS = user_days_sql(7)

ACTIVE_DAY_COUNTS = f"SELECT uid, count(*) AS numcount FROM ({USER_DAYS}) GROUP BY uid"

_PROFILE_D = ", ".join("d." + c for c in _PROFILE.split(", "))

SEVEN_DAY_ACTIVE = f"""
SELECT d.uid, c.numcount, {_PROFILE_D}, d.data_dt
FROM ({DAILY_ACTIVE}) d JOIN (SELECT uid, count(*) AS numcount FROM ({user_days_sql(7)}) GROUP BY uid) c
ON c.uid = d.uid WHERE c.numcount = 7
"""

SEVEN_DAY_ACTIVE_INTENDED = f"""
SELECT d.uid, c.numcount, {_PROFILE_D}, d.data_dt
FROM ({DAILY_ACTIVE_INTENDED}) d JOIN (SELECT uid, count(*) AS numcount FROM ({user_days_sql(6)}) GROUP BY uid) c
ON c.uid = d.uid WHERE c.numcount = 7
"""

UNMATCHED_LOGINS = f"""WITH {ACCOUNTS_CTE}
SELECT uid, count(*) AS n_logins, count(DISTINCT data_dt) AS n_days, min(data_dt) AS first_dt, max(data_dt) AS last_dt
FROM logins WHERE uid NOT IN (SELECT uid FROM accounts) GROUP BY uid
"""

MULTI_CHANNEL_USERS = f"""WITH {ACCOUNTS_CTE}
SELECT uid, CAST(count(DISTINCT reg_chnl) AS INTEGER) AS n_channels,
       list_sort(list_distinct(list(reg_chnl))) AS channels, count(*) AS n_rows
FROM accounts GROUP BY uid HAVING count(DISTINCT reg_chnl) >= 2
"""

ACTIVE_BY_CHANNEL = f"""WITH {ACCOUNTS_CTE}
SELECT l.data_dt, a.reg_chnl, count(DISTINCT l.uid) AS n_users
FROM logins l JOIN accounts a ON a.uid = l.uid GROUP BY l.data_dt, a.reg_chnl
"""

REGISTRATIONS = f"""WITH {ACCOUNTS_CTE}
SELECT reg_dt, reg_chnl, count(*) AS n_accounts, count(DISTINCT uid) AS n_users FROM accounts GROUP BY reg_dt, reg_chnl
"""


def _conflicts(table: str, chnl: str, ref: str) -> str:
    return f"""
SELECT '{chnl}' AS reg_chnl, t.uid, t.n_rows, d.n_distinct, t.n_ref_uid FROM
  (SELECT uid, count(*) AS n_rows, count(DISTINCT {ref}) AS n_ref_uid FROM {table} GROUP BY uid) t
  JOIN (SELECT uid, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM {table}) GROUP BY uid) d ON d.uid = t.uid
WHERE d.n_distinct > 1"""


CONFLICTING_ACCOUNTS = " UNION ALL ".join([
    _conflicts("users_wechat", "1", "wx_id"),
    _conflicts("users_alipay", "2", "aly_id"),
    _conflicts("users_qq", "3", "qqid"),
    _conflicts("users_app", "4", "app_id"),
])

LATE_LOGINS = """
SELECT data_dt, count(*) AS n_late,
       CAST(max(date_diff('day', CAST(login_tm AS DATE), CAST(strptime(data_dt, '%Y%m%d') AS DATE))) AS INTEGER) AS max_days_late
FROM logins WHERE CAST(login_tm AS DATE) < CAST(strptime(data_dt, '%Y%m%d') AS DATE)
GROUP BY data_dt
"""

LOGIN_DAY_COUNTS = "SELECT data_dt, count(*) AS n_logins, count(DISTINCT uid) AS n_users FROM logins GROUP BY data_dt"

ACTIVITY_STREAKS = f"""WITH {ACCOUNTS_CTE},
ud AS (
  SELECT DISTINCT uid, data_dt FROM logins
  WHERE data_dt <= {LOGIN_DAY} AND uid IN (SELECT uid FROM accounts)
),
isl AS (
  SELECT uid, data_dt,
         date_diff('day', DATE '1970-01-01', CAST(strptime(data_dt, '%Y%m%d') AS DATE))
           - row_number() OVER (PARTITION BY uid ORDER BY data_dt) AS island
  FROM ud
),
runs AS (SELECT uid, island, count(*) AS n, min(data_dt) AS f, max(data_dt) AS l FROM isl GROUP BY uid, island),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY n DESC, l DESC) AS k FROM runs)
SELECT r.uid, r.n AS longest_streak, r.f AS longest_first_dt, r.l AS longest_last_dt,
       coalesce((SELECT max(n) FROM runs c WHERE c.uid = r.uid AND c.l = {LOGIN_DAY}), 0) AS current_streak
FROM ranked r WHERE k = 1
"""
