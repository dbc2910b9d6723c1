"""Reference SQL (DuckDB dialect) for the catalog jobs, written from the rules
with plain string functions; tests compare the Spark jobs against it.

Views named after the raw tables (``songs_raw``) must exist.
"""


def album_title_sql(x: str) -> str:
    """Text between the first '《' and the next '》'; placeholder otherwise."""
    rest = f"substr({x}, strpos({x}, '《') + 1)"
    return (
        f"CASE WHEN strpos({x}, '《') > 0 AND strpos({rest}, '》') > 0 "
        f"THEN substr({rest}, 1, strpos({rest}, '》') - 1) ELSE '暂无专辑' END"
    )


def album_title_v1_sql(x: str) -> str:
    run = f"regexp_extract({x}, '《([^》]+)', 1)"
    return f"CASE WHEN coalesce({run}, '') <> '' THEN '《' || {run} || '》' ELSE '暂无专辑' END"


def epoch_text_sql(x: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' (UTC) of epoch-millisecond text, NULL when unreadable."""
    ms = f"TRY_CAST({x} AS DOUBLE)"
    return (
        f"CASE WHEN {ms} >= -62135596800000 AND {ms} < 253402300800000 "
        f"THEN strftime(make_timestamp(CAST(trunc({ms}) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') END"
    )


def lenient_time_sql(x: str) -> str:
    pat = "^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

    def g(i):
        return f"CAST(regexp_extract({x}, '{pat}', {i}) AS INTEGER)"

    ts = (
        f"(make_timestamp({g(1)}, 1, 1, 0, 0, 0) + to_months({g(2)} - 1) + to_days({g(3)} - 1)"
        f" + to_hours({g(4)}) + to_minutes({g(5)}) + to_seconds({g(6)}))"
    )
    return f"CASE WHEN regexp_matches({x}, '{pat}') AND {g(1)} > 0 THEN strftime({ts}, '%Y-%m-%d %H:%M:%S') END"


def post_time_sql(x: str) -> str:
    return (
        f"coalesce(CASE WHEN contains({x}, 'E') THEN {epoch_text_sql(x)} "
        f"ELSE {lenient_time_sql(x)} END, '')"
    )


def post_time_v1_sql(x: str) -> str:
    return f"CASE WHEN contains({x}, 'E') THEN {epoch_text_sql(x)} ELSE {x} END"


def singer_sql(x: str, i: int, key: str) -> str:
    """Field ``key`` of element ``i`` of a JSON array; '' when too short."""
    valid = f"(CASE WHEN json_valid({x}) THEN {x} END)"
    elem = f"json_extract({valid}, '$[{i}]')"
    return (
        f"CASE WHEN json_type({valid}) = 'ARRAY' THEN CASE WHEN json_array_length({valid}) <= {i} THEN '' "
        f"WHEN json_type({elem}) = 'OBJECT' THEN json_extract_string({elem}, '$.{key}') END END"
    )


def singer_v1_sql(x: str, field: str) -> str:
    tokens = f"string_split(replace(replace(replace(substr({x}, 2, length({x}) - 2), '{{', ''), '}}', ''), '\"', ''), ',')"
    usable = f"({x} IS NOT NULL AND {x} <> 'null' AND contains({x}, ','))"

    def value_of(i):
        parts = f"string_split({tokens}[{i}], ':')"
        return f"CASE WHEN len({parts}) = 2 AND {parts}[1] <> '' AND {parts}[2] <> '' THEN {parts}[2] ELSE '' END"

    two = {"singer1": value_of(1), "singer1id": value_of(2)}.get(field, "''")
    return (
        f"CASE WHEN {usable} AND len({tokens}) = 2 THEN {two} "
        f"WHEN {usable} AND len({tokens}) = 4 THEN '' END"
    )


def _int_tokens(x: str) -> str:
    tokens = f"string_split(replace(replace({x}, '[', ''), ']', ''), ',')"
    return f"list_transform({tokens}, lambda t: TRY_CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER))"


def product_types_sql(x: str) -> str:
    ints = _int_tokens(x)
    first_bad = f"list_position(list_transform({ints}, lambda v: v IS NULL), true)"
    return f"coalesce(CASE WHEN {first_bad} IS NULL THEN {ints} ELSE {ints}[1:{first_bad} - 1] END, []::INTEGER[])"


def product_types_v1_sql(x: str) -> str:
    ints = _int_tokens(x)
    return (
        f"CASE WHEN replace(replace({x}, '[', ''), ']', '') <> '' "
        f"AND list_position(list_transform({ints}, lambda v: v IS NULL), true) IS NULL THEN {ints} END"
    )


ALBUM_TITLES = f"SELECT nbr, album AS album_raw, {album_title_sql('album')} AS album_title FROM songs_raw"

ALBUM_TITLES_V1 = f"SELECT nbr, album AS album_raw, {album_title_v1_sql('album')} AS album_title_v1 FROM songs_raw"

POST_TIMES = f"SELECT nbr, post_time AS post_time_raw, {post_time_sql('post_time')} AS post_time_clean FROM songs_raw"

POST_TIMES_V1 = f"SELECT nbr, post_time AS post_time_raw, {post_time_v1_sql('post_time')} AS post_time_v1 FROM songs_raw"

SINGER_NAMES = (
    "SELECT nbr, "
    f"{singer_sql('singer_info', 0, 'name')} AS singer1, {singer_sql('singer_info', 0, 'id')} AS singer1id, "
    f"{singer_sql('singer_info', 1, 'name')} AS singer2, {singer_sql('singer_info', 1, 'id')} AS singer2id "
    "FROM songs_raw"
)

SINGER_NAMES_V1 = (
    "SELECT nbr, "
    + ", ".join(f"{singer_v1_sql('singer_info', f)} AS {f}" for f in ("singer1", "singer1id", "singer2", "singer2id"))
    + " FROM songs_raw"
)

PRODUCT_TYPE_LISTS = f"SELECT nbr, {product_types_sql('prdct_type')} AS prdct_type FROM songs_raw"

PRODUCT_TYPE_LISTS_V1 = f"SELECT nbr, {product_types_v1_sql('prdct_type')} AS prdct_type_v1 FROM songs_raw"

DISPLAY_NAMES = (
    "SELECT nbr, coalesce(name, other_name) AS name_current, "
    "CASE WHEN name IS NULL OR name = '' THEN other_name ELSE name END AS name_v1 FROM songs_raw"
)

_INT_CODES = (
    "bpm_val, star_level, video_qlty, video_mk, video_ftur, lyric_ftur, img_qlty, subtitles_type, "
    "audio_fmt, ori_sound_qlty, ori_trk, ori_trk_vol, acc_ver, acc_qlty, acc_trk_vol, acc_trk, width, "
    "height, video_rsvl, song_ver"
)

# The song dimension under the current rules, one row per raw row.
SONG_DIMENSION = f"""
SELECT nbr, coalesce(name, other_name) AS name, source, {album_title_sql('album')} AS album, prdct, lang,
       video_format, dur,
       {singer_sql('singer_info', 0, 'name')} AS singer1, {singer_sql('singer_info', 1, 'name')} AS singer2,
       {singer_sql('singer_info', 0, 'id')} AS singer1id, {singer_sql('singer_info', 1, 'id')} AS singer2id,
       0 AS mac_time, {post_time_sql('post_time')} AS post_time, pinyin_fst, pinyin, sing_type, ori_singer,
       lyricist, composer, {_INT_CODES}, auth_co, state, {product_types_sql('prdct_type')} AS prdct_type
FROM songs_raw
"""

_INT_CODES_V1 = _INT_CODES.replace("bpm_val,", "coalesce(bpm_val, 0) AS bpm_val,", 1)

SONG_DIMENSION_V1 = f"""
SELECT nbr, CASE WHEN name IS NULL OR name = '' THEN other_name ELSE name END AS name, source,
       {album_title_v1_sql('album')} AS album, prdct, lang, video_format, dur,
       {singer_v1_sql('singer_info', 'singer1')} AS singer1, {singer_v1_sql('singer_info', 'singer2')} AS singer2,
       {singer_v1_sql('singer_info', 'singer1id')} AS singer1id, {singer_v1_sql('singer_info', 'singer2id')} AS singer2id,
       0 AS mac_time, {post_time_v1_sql('post_time')} AS post_time, pinyin_fst, pinyin, sing_type, ori_singer,
       lyricist, composer, {_INT_CODES_V1}, auth_co, coalesce(state, 0) AS state,
       {product_types_v1_sql('prdct_type')} AS prdct_type
FROM songs_raw
"""


NUMBER_COLUMNS = (
    "source", "dur", "sing_type", "bpm_val", "star_level", "video_qlty", "video_mk", "video_ftur", "lyric_ftur",
    "img_qlty", "subtitles_type", "audio_fmt", "ori_sound_qlty", "ori_trk", "ori_trk_vol", "acc_ver", "acc_qlty",
    "acc_trk_vol", "acc_trk", "width", "height", "video_rsvl", "song_ver", "state",
)


def whole_number_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST({x} AS HUGEINT) AS INTEGER) END"


_TYPED = ", ".join(f"{whole_number_sql(c)} AS {c}" for c in NUMBER_COLUMNS)

TYPED_DELIVERY = f"SELECT * REPLACE ({_TYPED}) FROM songs_text"

DELIVERY_ERRORS = " UNION ALL ".join(
    f"SELECT nbr, '{c}' AS column_name, {c} AS value, "
    f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN 'out_of_range' ELSE 'not_a_number' END AS reason "
    f"FROM songs_text WHERE {c} IS NOT NULL AND ({whole_number_sql(c)}) IS NULL"
    for c in NUMBER_COLUMNS
)
