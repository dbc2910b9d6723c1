"""Reference SQL (DuckDB dialect) for the client log and play jobs.

Views named after the raw tables (``client_log``, ``songs_raw``, the channel
tables) must exist.  The run day defaults to the latest day of the log.
"""

PLAY_TYPE = "KTV_SONG_PLAY_REQ"
PLAY_FIELDS = (
    "songid", "mid", "optrate_type", "uid", "consume_type",
    "dur_time", "session_id", "songname", "pkg_id", "order_id",
)

LOG_DAY = "(SELECT max(data_dt) FROM client_log)"


def day_minus(n: int, day: str = LOG_DAY) -> str:
    return f"strftime(strptime({day}, '%Y%m%d') - INTERVAL {n} DAY, '%Y%m%d')"


# Every line with its fields; the payload is kept only when it is a JSON object.
LINES_CTE = f"""
lines AS (
  SELECT data_dt, value,
         string_split(regexp_replace(value, '&+$', ''), '&') AS f
  FROM client_log
),
classified AS (
  SELECT data_dt, value, len(f) AS n_fields,
         CASE WHEN len(f) = 6 THEN f[3] END AS log_type,
         CASE WHEN len(f) = 6 THEN f[4] END AS payload,
         CASE WHEN len(f) = 6 AND json_valid(f[4]) THEN f[4] END AS valid_json
  FROM lines
),
typed AS (
  SELECT *, json_type(valid_json) = 'OBJECT' AS is_object,
         contains(log_type, '{PLAY_TYPE}') AS play_like
  FROM classified
)"""

_FIELDS = ", ".join(f"json_extract_string(valid_json, '$.{c}') AS {c}" for c in PLAY_FIELDS)

PLAYS_CTE = f"""{LINES_CTE},
plays AS (
  SELECT {_FIELDS}, data_dt FROM typed
  WHERE log_type = '{PLAY_TYPE}' AND coalesce(is_object, false)
)"""

_REJECT_REASON = (
    "CASE WHEN n_fields <> 6 THEN 'field_count' "
    "WHEN play_like AND NOT coalesce(is_object, false) THEN 'bad_payload' END"
)

SPLIT_LOG_LINES = """
SELECT data_dt, value, string_split(regexp_replace(value, '&+$', ''), '&') AS fields,
       CAST(len(string_split(regexp_replace(value, '&+$', ''), '&')) AS INTEGER) AS n_fields
FROM client_log
"""

LINES_WITH_SIX_FIELDS = f"WITH {LINES_CTE} SELECT data_dt, value FROM classified WHERE n_fields = 6"

TYPES_AND_PAYLOADS = f"WITH {LINES_CTE} SELECT data_dt, log_type, payload FROM classified WHERE n_fields = 6"

PLAY_PAYLOAD_FIELDS = f"""WITH {LINES_CTE}
SELECT data_dt, log_type, {_FIELDS} FROM typed WHERE play_like AND coalesce(is_object, false)
"""

REJECTED_LINES = f"""WITH {LINES_CTE}
SELECT data_dt, value, {_REJECT_REASON} AS reason, CAST(n_fields AS INTEGER) AS n_fields
FROM typed WHERE {_REJECT_REASON} IS NOT NULL
"""

LOG_TYPE_COUNT = f"""WITH {LINES_CTE}
SELECT {LOG_DAY} AS data_dt, CAST(count(DISTINCT log_type) AS BIGINT) AS n_types
FROM classified WHERE n_fields = 6 AND data_dt = {LOG_DAY}
"""

LOG_TYPE_COUNTS_PER_DAY = f"""WITH {LINES_CTE}
SELECT data_dt, log_type, count(*) AS n_lines, count(DISTINCT value) AS n_distinct_lines
FROM classified GROUP BY data_dt, log_type
"""

RESENT_LINES = """
SELECT value, count(*) AS n_rows, count(DISTINCT data_dt) AS n_days, min(data_dt) AS first_dt, max(data_dt) AS last_dt
FROM client_log GROUP BY value HAVING count(*) > 1
"""

INGESTED_DAY = f"WITH {PLAYS_CTE} SELECT * FROM plays WHERE data_dt = {LOG_DAY}"

INGESTED_ALL_DAYS = f"WITH {PLAYS_CTE} SELECT * FROM plays"

_RECORD = (
    f"CASE WHEN play_like THEN concat_ws(chr(9), "
    + ", ".join(f"coalesce(json_extract_string(valid_json, '$.{c}'), 'null')" for c in PLAY_FIELDS)
    + ") ELSE payload END"
)

ARCHIVED_RECORDS = f"""WITH {LINES_CTE}
SELECT data_dt, log_type, {_RECORD} AS record FROM typed
WHERE n_fields = 6 AND data_dt = {LOG_DAY} AND {_REJECT_REASON} IS NULL
"""

ARCHIVED_PLAY_RECORDS = f"SELECT * FROM ({ARCHIVED_RECORDS}) WHERE log_type = '{PLAY_TYPE}'"

_LINE = "concat_ws(chr(9), " + ", ".join(f"coalesce({c}, 'null')" for c in PLAY_FIELDS) + ")"

STAGED_PLAY_LINES = f"WITH {PLAYS_CTE} SELECT data_dt, {_LINE} AS line FROM plays WHERE data_dt = {LOG_DAY}"

LOADED_STAGED_PLAYS = (
    f"WITH {PLAYS_CTE}, staged AS (SELECT data_dt, string_split({_LINE}, chr(9)) AS p FROM plays "
    f"WHERE data_dt = {LOG_DAY}) SELECT "
    + ", ".join(f"p[{i + 1}] AS {c}" for i, c in enumerate(PLAY_FIELDS))
    + ", data_dt FROM staged"
)

# ---- plays analytics --------------------------------------------------------

DAILY_PLAY_COUNTS = f"""WITH {PLAYS_CTE}
SELECT songid, data_dt, count(*) AS sing_cnt, count(DISTINCT uid) AS usr_cnt, count(DISTINCT order_id) AS ordr_cnt
FROM plays WHERE songid IS NOT NULL GROUP BY songid, data_dt
"""

PLAY_SUMMARY_PER_DAY = f"""WITH {PLAYS_CTE}
SELECT data_dt, count(*) AS n_plays, count(DISTINCT songid) AS n_songs, count(DISTINCT uid) AS n_users,
       count(DISTINCT order_id) AS n_orders, count(*) FILTER (WHERE uid IS NULL) AS n_null_uid
FROM plays GROUP BY data_dt
"""

ORPHAN_PLAYS = f"""WITH {PLAYS_CTE}
SELECT songid, count(*) AS sing_cnt, count(DISTINCT data_dt) AS n_days, min(data_dt) AS first_dt, max(data_dt) AS last_dt
FROM plays WHERE songid IS NOT NULL AND songid NOT IN (SELECT nbr FROM songs_raw WHERE nbr IS NOT NULL)
GROUP BY songid
"""

CHANNEL_UIDS_CTE = """
channel_uids AS (
  SELECT DISTINCT uid, '1' AS reg_chnl FROM users_wechat
  UNION SELECT DISTINCT uid, '2' FROM users_alipay
  UNION SELECT DISTINCT uid, '3' FROM users_qq
  UNION SELECT DISTINCT uid, '4' FROM users_app
)"""

PLAYS_PER_REG_CHANNEL = f"""WITH {PLAYS_CTE}, {CHANNEL_UIDS_CTE}
SELECT p.data_dt, c.reg_chnl, count(*) AS n_plays, count(DISTINCT p.uid) AS n_users
FROM plays p LEFT JOIN channel_uids c ON TRY_CAST(p.uid AS BIGINT) = c.uid
GROUP BY p.data_dt, c.reg_chnl
"""


def song_counts(lookback: int, prefix: str) -> str:
    return f"""WITH {PLAYS_CTE}
SELECT songid, count(*) AS {prefix}_sing_cnt, CAST(0 AS BIGINT) AS {prefix}_supp_cnt,
       count(DISTINCT uid) AS {prefix}_usr_cnt, count(DISTINCT order_id) AS {prefix}_ordr_cnt
FROM plays WHERE songid IS NOT NULL AND data_dt BETWEEN {day_minus(lookback)} AND {LOG_DAY}
GROUP BY songid
"""


SONG_COUNTS_DAY = song_counts(0, "day")
SONG_COUNTS_7D = song_counts(7, "rct_7")
SONG_COUNTS_30D = song_counts(30, "rct_30")

DAILY_COUNTS_CTE = f"""{PLAYS_CTE},
daily AS (SELECT songid, data_dt, count(*) AS n FROM plays WHERE songid IS NOT NULL GROUP BY songid, data_dt)"""

SONG_PEAKS = f"""WITH {DAILY_COUNTS_CTE}
SELECT songid,
       CAST(coalesce(max(n) FILTER (WHERE data_dt BETWEEN {day_minus(7)} AND {day_minus(1)}), 0) AS BIGINT) AS rct_7_top_sing_cnt,
       CAST(0 AS BIGINT) AS rct_7_top_supp_cnt,
       CAST(coalesce(max(n) FILTER (WHERE data_dt BETWEEN {day_minus(30)} AND {day_minus(1)}), 0) AS BIGINT) AS rct_30_top_sing_cnt,
       CAST(0 AS BIGINT) AS rct_30_top_supp_cnt
FROM daily WHERE data_dt BETWEEN {day_minus(30)} AND {LOG_DAY}
GROUP BY songid
"""


def heat_sql(sing: str, days: str, top: str) -> str:
    """The heat index with zero likes, whole-number division by ``days``."""
    def lvl(x):
        return f"ln(floor({x} / {days}) + 1)"
    return f"10 * pow(0.8 * (0.63 * {lvl(sing)} + 0.37 * {lvl(top)}) + 0.2 * (0.63 * ln(1) + 0.37 * ln(1)), 2)"


SONG_HEAT_SCORES = f"""WITH {DAILY_COUNTS_CTE},
periods AS (SELECT * FROM (VALUES ('1', 1), ('7', 7), ('30', 30)) t(period, days)),
win AS (
  SELECT d.songid, p.period, p.days, sum(d.n) AS sing, max(d.n) AS top_sing
  FROM daily d JOIN periods p ON d.data_dt BETWEEN strftime(strptime({LOG_DAY}, '%Y%m%d') - to_days(p.days - 1), '%Y%m%d') AND {LOG_DAY}
  GROUP BY d.songid, p.period, p.days
)
SELECT songid, period, CAST(sing AS BIGINT) AS sing, CAST(top_sing AS BIGINT) AS top_sing,
       {heat_sql('sing', 'days', 'top_sing')} AS rsi
FROM win
"""


# Plays whose line counts once, on its first day, with their time and booth.
_SINGLE_PLAYS = f"""{LINES_CTE},
single AS (
  SELECT min(data_dt) AS data_dt, value, any_value(valid_json) AS payload,
         TRY_CAST(regexp_extract(string_split(value, '&')[1], '([0-9]{{13}})$', 1) AS BIGINT) AS ms
  FROM typed WHERE log_type = '{PLAY_TYPE}' AND coalesce(is_object, false) GROUP BY value
)"""

ROYALTIES = f"""WITH {_SINGLE_PLAYS},
sung AS (SELECT data_dt[1:6] AS month, json_extract_string(payload, '$.songid') AS songid FROM single),
holders AS (SELECT nbr, min(auth_co) AS auth_co FROM songs_raw GROUP BY nbr)
SELECT month, auth_co, count(*) AS n_plays, count(DISTINCT songid) AS n_songs,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM sung LEFT JOIN holders ON songid = nbr GROUP BY month, auth_co
"""

ACCOUNTS_AT_TWO_BOOTHS = f"""WITH {_SINGLE_PLAYS},
p AS (
  SELECT row_number() OVER () AS id, json_extract_string(payload, '$.uid') AS uid, json_extract_string(payload, '$.mid') AS mid, ms
  FROM single
),
q AS (SELECT * FROM p WHERE uid IS NOT NULL AND mid IS NOT NULL AND ms IS NOT NULL),
clashing AS (SELECT DISTINCT a.id FROM q a JOIN q b ON a.uid = b.uid AND a.mid <> b.mid AND abs(a.ms - b.ms) <= 300000)
SELECT uid, count(*) AS n_plays, count(c.id) AS n_clashing, count(DISTINCT mid) AS n_booths,
       min(CASE WHEN c.id IS NOT NULL THEN ms END) AS first_ms
FROM q LEFT JOIN clashing c ON q.id = c.id GROUP BY uid HAVING count(c.id) > 0
"""

AUDIENCE_OF_ADS = f"""WITH {_SINGLE_PLAYS},
p AS (SELECT json_extract_string(payload, '$.uid') AS uid, json_extract_string(payload, '$.mid') AS mid, ms FROM single WHERE ms IS NOT NULL),
ads AS (
  SELECT value, any_value(json_extract_string(valid_json, '$.ad_id')) AS ad_id, any_value(json_extract_string(valid_json, '$.mid')) AS mid,
         TRY_CAST(regexp_extract(string_split(value, '&')[1], '([0-9]{{13}})$', 1) AS BIGINT) AS ms
  FROM typed WHERE log_type = 'KTV_AD_SHOW_REQ' AND coalesce(is_object, false) GROUP BY value
),
shows AS (SELECT * FROM ads WHERE ad_id IS NOT NULL AND mid IS NOT NULL AND ms IS NOT NULL)
SELECT ad_id, count(DISTINCT value) AS n_shows, count(DISTINCT s.mid) AS n_booths,
       count(DISTINCT CASE WHEN p.ms IS NOT NULL THEN value END) AS n_seen, count(DISTINCT uid) AS n_users
FROM shows s LEFT JOIN p ON s.mid = p.mid AND abs(s.ms - p.ms) <= 1800000 GROUP BY ad_id
"""
