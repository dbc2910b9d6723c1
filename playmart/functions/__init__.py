"""Column -> Column functions: native Spark expressions, no Python UDFs."""

from playmart.functions.catalog import (
    album_title,
    album_title_v1,
    name_fallback,
    name_fallback_v1,
    post_time,
    post_time_v1,
    product_types,
    product_types_v1,
    singer_fields,
    singer_fields_v1,
)
from playmart.functions.days import shift_day, shift_day_key
from playmart.functions.logline import (
    PLAY_TYPE,
    join_fields,
    parse_play_payload,
    split_log_line,
    strip_type_tag,
)
from playmart.functions.sql import register_sql_functions

__all__ = [
    "PLAY_TYPE", "album_title", "album_title_v1",
    "join_fields", "name_fallback", "name_fallback_v1", "parse_play_payload",
    "post_time", "post_time_v1", "product_types", "product_types_v1",
    "shift_day", "shift_day_key", "singer_fields", "singer_fields_v1",
    "register_sql_functions", "split_log_line", "strip_type_tag",
]
