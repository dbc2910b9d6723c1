"""Reference SQL (DuckDB dialect) for the song feature and heat-ranking jobs.

Written directly from the definitions: conditional counts over the window of
each day, the catalog left-joined to them, and ``row_number`` for ranks.
"""

from playmart.plans.catalog_sql import SONG_DIMENSION
from playmart.plans.client_log_sql import LOG_DAY, PLAYS_CTE, heat_sql

_ATTRS = (
    "nbr", "name", "source", "album", "prdct", "lang", "video_format", "dur",
    "singer1", "singer2", "singer1id", "singer2id", "mac_time",
)


def _minus(day: str, n: int) -> str:
    return f"strftime(strptime({day}, '%Y%m%d') - INTERVAL {n} DAY, '%Y%m%d')"


def features_sql(days_sql: str, lb7: int, lb30: int, gated: bool, peak_includes_day: bool) -> str:
    """Feature rows of every catalog row for every day ``d`` of ``days_sql``."""
    last_peak_day = "dd.d" if peak_includes_day else _minus("dd.d", 1)

    def gate(x):
        return f"CASE WHEN coalesce(m.sing_cnt, 0) > 0 THEN coalesce({x}, 0) ELSE 0 END" if gated else f"coalesce({x}, 0)"

    cols7 = [
        f"{gate('m.s7')} AS rct_7_sing_cnt", "0 AS rct_7_supp_cnt", f"{gate('pk.t7')} AS rct_7_top_sing_cnt",
        "0 AS rct_7_top_supp_cnt", f"{gate('m.u7')} AS rct_7_usr_cnt", f"{gate('m.o7')} AS rct_7_ordr_cnt",
    ]
    cols30 = [c.replace("rct_7", "rct_30").replace("m.s7", "m.s30").replace("pk.t7", "pk.t30")
              .replace("m.u7", "m.u30").replace("m.o7", "m.o30") for c in cols7]
    return f"""WITH {PLAYS_CTE},
catalog AS ({SONG_DIMENSION}),
days AS ({days_sql}),
pw AS (
  SELECT dd.d, p.* FROM days dd JOIN plays p
  ON p.songid IS NOT NULL AND p.data_dt BETWEEN {_minus('dd.d', lb30)} AND dd.d
),
m AS (
  SELECT d, songid,
    count(*) FILTER (WHERE data_dt = d) AS sing_cnt,
    count(DISTINCT uid) FILTER (WHERE data_dt = d) AS usr_cnt,
    count(DISTINCT order_id) FILTER (WHERE data_dt = d) AS ordr_cnt,
    count(*) FILTER (WHERE data_dt >= {_minus('d', lb7)}) AS s7,
    count(DISTINCT uid) FILTER (WHERE data_dt >= {_minus('d', lb7)}) AS u7,
    count(DISTINCT order_id) FILTER (WHERE data_dt >= {_minus('d', lb7)}) AS o7,
    count(*) AS s30, count(DISTINCT uid) AS u30, count(DISTINCT order_id) AS o30
  FROM pw GROUP BY d, songid
),
daily AS (SELECT songid, data_dt, count(*) AS n FROM plays WHERE songid IS NOT NULL GROUP BY songid, data_dt),
pk AS (
  SELECT dd.d, daily.songid,
    max(n) FILTER (WHERE data_dt >= {_minus('dd.d', lb7)}) AS t7, max(n) AS t30
  FROM days dd JOIN daily ON daily.data_dt BETWEEN {_minus('dd.d', lb30)} AND {last_peak_day}
  GROUP BY dd.d, daily.songid
)
SELECT {', '.join('c.' + a for a in _ATTRS)},
  coalesce(m.sing_cnt, 0) AS sing_cnt, 0 AS supp_cnt, coalesce(m.usr_cnt, 0) AS usr_cnt, coalesce(m.ordr_cnt, 0) AS ordr_cnt,
  {', '.join(cols7)}, {', '.join(cols30)}, dd.d AS data_dt
FROM catalog c CROSS JOIN days dd
LEFT JOIN m ON m.d = dd.d AND m.songid = c.nbr
LEFT JOIN pk ON pk.d = dd.d AND pk.songid = c.nbr
"""


_LAST_DAY = f"SELECT {LOG_DAY} AS d"
_ALL_DAYS = "SELECT DISTINCT data_dt AS d FROM client_log"

FEATURES_FOR_DAY = features_sql(_LAST_DAY, 7, 30, gated=True, peak_includes_day=False)
FEATURES_FOR_DAY_INTENDED = features_sql(_LAST_DAY, 6, 29, gated=False, peak_includes_day=True)
FEATURES_ALL_DAYS = features_sql(_ALL_DAYS, 7, 30, gated=True, peak_includes_day=False)


def _history_ranking(day: str) -> str:
    """Song-day rows of the 31-day history ranked by the one-day heat score."""
    return f"""WITH {PLAYS_CTE},
catalog AS ({SONG_DIMENSION}),
days AS (SELECT DISTINCT data_dt AS d FROM client_log WHERE data_dt BETWEEN {_minus(day, 30)} AND {day}),
daily AS (SELECT songid, data_dt, count(*) AS n FROM plays WHERE songid IS NOT NULL GROUP BY songid, data_dt),
hist AS (
  SELECT c.nbr, c.name, dd.d, coalesce(daily.n, 0) AS sing_cnt
  FROM catalog c CROSS JOIN days dd LEFT JOIN daily ON daily.songid = c.nbr AND daily.data_dt = dd.d
),
scored AS (SELECT *, {heat_sql('sing_cnt', '1', '0')} AS rsi FROM hist),
per AS (
  SELECT '1' AS period, * FROM scored WHERE d = {day}
  UNION ALL SELECT '7', * FROM scored WHERE d >= {_minus(day, 7)}
  UNION ALL SELECT '30', * FROM scored
)
SELECT period, nbr, name, rsi,
       row_number() OVER (PARTITION BY period ORDER BY sing_cnt DESC, nbr, d, name ASC NULLS FIRST) AS rsi_rank,
       {day} AS data_dt
FROM per"""


HEAT_RANKING = _history_ranking(LOG_DAY)

EXPORTED_HEAT = f"SELECT period, nbr, name, rsi, rsi_rank FROM ({HEAT_RANKING})"

HEAT_RANKING_INTENDED = f"""WITH f AS ({FEATURES_FOR_DAY_INTENDED}),
per AS (
  SELECT '1' AS period, nbr, name, {heat_sql('sing_cnt', '1', '0')} AS rsi FROM f
  UNION ALL SELECT '7', nbr, name, {heat_sql('rct_7_sing_cnt', '7', 'rct_7_top_sing_cnt')} FROM f
  UNION ALL SELECT '30', nbr, name, {heat_sql('rct_30_sing_cnt', '30', 'rct_30_top_sing_cnt')} FROM f
)
SELECT period, nbr, name, rsi,
       row_number() OVER (PARTITION BY period ORDER BY round(rsi, 9) DESC, nbr, name ASC NULLS FIRST) AS rsi_rank,
       {LOG_DAY} AS data_dt
FROM per"""

HOTTEST_SONGS = f"SELECT * FROM ({HEAT_RANKING_INTENDED}) WHERE rsi_rank <= 10"

_PREVIOUS_DAY = _minus(LOG_DAY, 1)

HEAT_RANK_MOVES = f"""WITH
today AS (SELECT nbr, min(rsi_rank) AS r FROM ({_history_ranking(LOG_DAY)}) WHERE period = '1' GROUP BY nbr),
before AS (SELECT nbr, min(rsi_rank) AS r FROM ({_history_ranking(_PREVIOUS_DAY)}) WHERE period = '1' GROUP BY nbr)
SELECT coalesce(t.nbr, b.nbr) AS nbr, t.r AS rank_today, b.r AS rank_yesterday, b.r - t.r AS rank_change
FROM today t FULL OUTER JOIN before b ON t.nbr = b.nbr
"""
