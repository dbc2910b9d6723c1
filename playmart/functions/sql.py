"""The cleaning rules and the heat index as SQL functions.

``register_sql_functions(spark)`` creates session-scoped SQL functions whose
bodies are native expressions (no Python runs), so SQL users can write
``SELECT album_title(album) FROM songs_raw``.  Their results equal the column
functions of :mod:`playmart.functions`.
"""

from pyspark.sql import SparkSession

from playmart.functions.catalog import DECIMAL

_LENIENT = "'^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"


def _g(i: int) -> str:
    return f"try_cast(regexp_extract(x, {_LENIENT}, {i}) AS INT)"


_EPOCH_TEXT = (
    f"CASE WHEN x RLIKE '{DECIMAL}' AND try_cast(x AS DOUBLE) >= -62135596800000 AND try_cast(x AS DOUBLE) < 253402300800000 "
    "THEN substring(CAST(timestampadd(MILLISECOND, try_cast(try_cast(x AS DOUBLE) AS BIGINT), "
    "TIMESTAMP_NTZ '1970-01-01 00:00:00') AS STRING), 1, 19) END"
)

_LENIENT_TS = (
    f"(try_make_timestamp_ntz({_g(1)}, 1, 1, 0, 0, 0) + "
    f"make_interval(0, {_g(2)} - 1, 0, {_g(3)} - 1, {_g(4)}, {_g(5)}, CAST({_g(6)} AS DECIMAL(18, 6))))"
)

_LENIENT_TEXT = (
    f"CASE WHEN x RLIKE {_LENIENT} AND year({_LENIENT_TS}) BETWEEN 1 AND 9999 "
    f"THEN substring(CAST({_LENIENT_TS} AS STRING), 1, 19) END"
)

_INTS = (
    "transform(split(translate(x, '[]', ''), ',', -1), "
    f"v -> CASE WHEN v RLIKE '{DECIMAL}' THEN try_cast(try_cast(v AS DOUBLE) AS INT) END)"
)


def _singer(i: int, key: str) -> str:
    return (
        f"CASE WHEN json_array_length(x) <= {i} THEN '' "
        f"WHEN json_array_length(x) > {i} THEN get_json_object(x, '$[{i}].{key}') END"
    )


# name -> (parameters, return type, body)
SQL_FUNCTIONS = {
    "album_title": (
        "x STRING", "STRING",
        "CASE WHEN x RLIKE '《[^》]*》' THEN regexp_extract(x, '《([^》]*)》', 1) ELSE '暂无专辑' END",
    ),
    "album_title_v1": (
        "x STRING", "STRING",
        "coalesce(concat('《', nullif(regexp_extract(x, '《([^》]+)', 1), ''), '》'), '暂无专辑')",
    ),
    "post_time": (
        "x STRING", "STRING",
        f"coalesce(CASE WHEN contains(x, 'E') THEN {_EPOCH_TEXT} ELSE {_LENIENT_TEXT} END, '')",
    ),
    "post_time_v1": ("x STRING", "STRING", f"CASE WHEN contains(x, 'E') THEN {_EPOCH_TEXT} ELSE x END"),
    "singer_field": (
        "x STRING, selector STRING", "STRING",
        "CASE selector "
        f"WHEN 'singer1' THEN {_singer(0, 'name')} WHEN 'singer1id' THEN {_singer(0, 'id')} "
        f"WHEN 'singer2' THEN {_singer(1, 'name')} WHEN 'singer2id' THEN {_singer(1, 'id')} ELSE '' END",
    ),
    "product_types": (
        "x STRING", "ARRAY<INT>",
        f"coalesce(slice({_INTS}, 1, CAST(array_position(concat(transform({_INTS}, v -> v IS NULL), "
        "array(true)), true) AS INT) - 1), CAST(array() AS ARRAY<INT>))",
    ),
    "heat_index": (
        "sing BIGINT, supp BIGINT, days BIGINT, top_sing BIGINT, top_supp BIGINT", "DOUBLE",
        "10.0 * pow(0.8 * (0.63 * ln(floor(sing / days) + 1) + 0.37 * ln(floor(top_sing / days) + 1)) "
        "+ 0.2 * (0.63 * ln(floor(supp / days) + 1) + 0.37 * ln(floor(top_supp / days) + 1)), 2)",
    ),
    "shift_day_key": (
        "d STRING, n INT", "STRING", "date_format(date_sub(to_date(d, 'yyyyMMdd'), n), 'yyyyMMdd')",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
