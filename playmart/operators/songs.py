"""The song dimension: the raw catalog cleaned into 43 typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import catalog as rules
from playmart.schemas import SONG_INT_CODES, SONGS


def _assemble(raw: DataFrame, name, album, post_time, singers, prdct_type, ints, state) -> DataFrame:
    cols = {
        "nbr": F.col("nbr"),
        "name": name,
        "source": F.col("source"),
        "album": album,
        "prdct": F.col("prdct"),
        "lang": F.col("lang"),
        "video_format": F.col("video_format"),
        "dur": F.col("dur"),
        **singers,
        "mac_time": F.lit(0),
        "post_time": post_time,
        "pinyin_fst": F.col("pinyin_fst"),
        "pinyin": F.col("pinyin"),
        "sing_type": F.col("sing_type"),
        "ori_singer": F.col("ori_singer"),
        "lyricist": F.col("lyricist"),
        "composer": F.col("composer"),
        **ints,
        "auth_co": F.col("auth_co"),
        "state": state,
        "prdct_type": prdct_type,
    }
    return raw.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in SONGS.fields])


def song_dimension(raw: DataFrame) -> DataFrame:
    """Clean the raw catalog under the current rules; one row per raw row."""
    return _assemble(
        raw,
        name=rules.name_fallback(F.col("name"), F.col("other_name")),
        album=rules.album_title(F.col("album")),
        post_time=rules.post_time(F.col("post_time")),
        singers=rules.singer_fields(F.col("singer_info")),
        prdct_type=rules.product_types(F.col("prdct_type")),
        ints={c: F.col(c) for c in SONG_INT_CODES},
        state=F.col("state"),
    )


def song_dimension_v1(raw: DataFrame) -> DataFrame:
    """Clean the raw catalog under the older rules; missing tempo and state become 0."""
    ints = {c: F.col(c) for c in SONG_INT_CODES}
    ints["bpm_val"] = F.coalesce(F.col("bpm_val"), F.lit(0))
    return _assemble(
        raw,
        name=rules.name_fallback_v1(F.col("name"), F.col("other_name")),
        album=rules.album_title_v1(F.col("album")),
        post_time=rules.post_time_v1(F.col("post_time")),
        singers=rules.singer_fields_v1(F.col("singer_info")),
        prdct_type=rules.product_types_v1(F.col("prdct_type")),
        ints=ints,
        state=F.coalesce(F.col("state"), F.lit(0)),
    )


def display_names(raw: DataFrame) -> DataFrame:
    """Each row's display name under the current and the older fallback rule."""
    return raw.select(
        "nbr",
        rules.name_fallback(F.col("name"), F.col("other_name")).alias("name_current"),
        rules.name_fallback_v1(F.col("name"), F.col("other_name")).alias("name_v1"),
    )
