"""Column layouts of the input, warehouse and serving tables.

Day keys are ``yyyyMMdd`` strings throughout.  Partitioned warehouse tables are
read with these schemas so that ``data_dt`` is never inferred as a number.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The ten fields of a play payload, in the order the plays table stores them.
PLAY_FIELDS = (
    "songid", "mid", "optrate_type", "uid", "consume_type",
    "dur_time", "session_id", "songname", "pkg_id", "order_id",
)

PLAYS = StructType(
    [StructField(c, StringType()) for c in PLAY_FIELDS]
    + [StructField("data_dt", StringType())]
)

CLIENT_LOG = StructType([
    StructField("data_dt", StringType()),
    StructField("value", StringType()),
])

REJECTS = StructType([
    StructField("data_dt", StringType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
    StructField("n_fields", IntegerType()),
])

LOG_RECORDS = StructType([
    StructField("record", StringType()),
    StructField("data_dt", StringType()),
    StructField("log_type", StringType()),
    StructField("type_key", StringType()),
])

# Integer codes of the catalog, copied unchanged into the song dimension.
SONG_INT_CODES = (
    "bpm_val", "star_level", "video_qlty", "video_mk", "video_ftur", "lyric_ftur",
    "img_qlty", "subtitles_type", "audio_fmt", "ori_sound_qlty", "ori_trk",
    "ori_trk_vol", "acc_ver", "acc_qlty", "acc_trk_vol", "acc_trk", "width",
    "height", "video_rsvl", "song_ver",
)

SONGS = StructType(
    [
        StructField("nbr", StringType()),
        StructField("name", StringType()),
        StructField("source", IntegerType()),
        StructField("album", StringType()),
        StructField("prdct", StringType()),
        StructField("lang", StringType()),
        StructField("video_format", StringType()),
        StructField("dur", IntegerType()),
        StructField("singer1", StringType()),
        StructField("singer2", StringType()),
        StructField("singer1id", StringType()),
        StructField("singer2id", StringType()),
        StructField("mac_time", IntegerType()),
        StructField("post_time", StringType()),
        StructField("pinyin_fst", StringType()),
        StructField("pinyin", StringType()),
        StructField("sing_type", IntegerType()),
        StructField("ori_singer", StringType()),
        StructField("lyricist", StringType()),
        StructField("composer", StringType()),
    ]
    + [StructField(c, IntegerType()) for c in SONG_INT_CODES]
    + [
        StructField("auth_co", StringType()),
        StructField("state", IntegerType()),
        StructField("prdct_type", ArrayType(IntegerType())),
    ]
)

# Song attributes carried into the feature table.
FEATURE_ATTRIBUTES = (
    "nbr", "name", "source", "album", "prdct", "lang", "video_format", "dur",
    "singer1", "singer2", "singer1id", "singer2id", "mac_time",
)

FEATURE_METRICS = (
    "sing_cnt", "supp_cnt", "usr_cnt", "ordr_cnt",
    "rct_7_sing_cnt", "rct_7_supp_cnt", "rct_7_top_sing_cnt", "rct_7_top_supp_cnt",
    "rct_7_usr_cnt", "rct_7_ordr_cnt",
    "rct_30_sing_cnt", "rct_30_supp_cnt", "rct_30_top_sing_cnt", "rct_30_top_supp_cnt",
    "rct_30_usr_cnt", "rct_30_ordr_cnt",
)

SONG_FEATURES = StructType(
    [f for f in SONGS.fields if f.name in FEATURE_ATTRIBUTES]
    + [StructField(c, LongType()) for c in FEATURE_METRICS]
    + [StructField("data_dt", StringType())]
)

SONG_HEAT = StructType([
    StructField("period", StringType()),
    StructField("nbr", StringType()),
    StructField("name", StringType()),
    StructField("rsi", DoubleType()),
    StructField("rsi_rank", LongType()),
    StructField("data_dt", StringType()),
])

ACCOUNT_COLUMNS = (
    "uid", "reg_mid", "reg_chnl", "ref_uid", "gdr", "birthday", "msisdn", "loc_id",
    "log_mde", "reg_dt", "reg_tm", "usr_exp", "score", "level", "usr_type",
    "is_cert", "is_stdnt",
)

USER_ACCOUNTS = StructType([
    StructField("uid", LongType()),
    StructField("reg_mid", LongType()),
    StructField("reg_chnl", StringType()),
    StructField("ref_uid", StringType()),
    StructField("gdr", StringType()),
    StructField("birthday", StringType()),
    StructField("msisdn", StringType()),
    StructField("loc_id", IntegerType()),
    StructField("log_mde", IntegerType()),
    StructField("reg_dt", StringType()),
    StructField("reg_tm", StringType()),
    StructField("usr_exp", LongType()),
    StructField("score", LongType()),
    StructField("level", IntegerType()),
    StructField("usr_type", StringType()),
    StructField("is_cert", StringType()),
    StructField("is_stdnt", StringType()),
])

DAILY_USERS = StructType(USER_ACCOUNTS.fields + [StructField("data_dt", StringType())])

ACTIVE_USERS = StructType(
    [USER_ACCOUNTS["uid"], StructField("numcount", LongType())]
    + [f for f in USER_ACCOUNTS.fields if f.name != "uid"]
    + [StructField("data_dt", StringType())]
)
