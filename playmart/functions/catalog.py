"""Cleaning rules for the raw song catalog.

Each rule exists in the current form and in an older ("v1") form that older
tables were built with.  All are native expressions, safe under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Album placeholder meaning "no album".
NO_ALBUM = "暂无专辑"

# Epoch milliseconds of 0001-01-01 and 10000-01-01: the range a timestamp can print.
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300800000


# A leading 'y-M-d H:m:s' with a 1-4 digit year and 1-2 digit fields.
_LENIENT_TIME = (
    r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
)


# A decimal number; casts alone would also take suffixes such as 2f or 1d.
DECIMAL = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def name_fallback(name: Column, other_name: Column) -> Column:
    """Display name: ``name``, or ``other_name`` when ``name`` is null."""
    return F.coalesce(name, other_name)


def name_fallback_v1(name: Column, other_name: Column) -> Column:
    """Older display name: ``other_name`` when ``name`` is null or empty."""
    return F.when(name.isNull() | (name == ""), other_name).otherwise(name)


def album_title(album: Column) -> Column:
    """Text between the first '《' and the next '》' (maybe empty), else the placeholder."""
    return F.when(
        album.rlike("《[^》]*》"), F.regexp_extract(album, "《([^》]*)》", 1)
    ).otherwise(F.lit(NO_ALBUM))


def album_title_v1(album: Column) -> Column:
    """'《' + the first run of non-'》' characters after a '《' + '》'; no closing mark needed."""
    run = F.regexp_extract(album, "《([^》]+)", 1)
    return F.coalesce(
        F.concat(F.lit("《"), F.nullif(run, F.lit("")), F.lit("》")), F.lit(NO_ALBUM)
    )


def _epoch_ms_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (UTC) of epoch-millisecond text, null when not printable."""
    ms = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    in_range = (ms >= F.lit(_MIN_EPOCH_MS)) & (ms < F.lit(_MAX_EPOCH_MS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.timestamp_add("MILLISECOND", ms.try_cast("bigint"), epoch)
    return F.when(in_range, F.substring(ts.cast("string"), 1, 19))


def _lenient_time_text(text: Column) -> Column:
    """Leading 'y-M-d H:m:s', overflowing fields rolled over, as 'yyyy-MM-dd HH:mm:ss'.

    Null unless the rolled-over time falls in years 1 to 9999.
    """

    def g(i):
        return F.regexp_extract(text, _LENIENT_TIME, i).try_cast("int")

    base = F.try_make_timestamp_ntz(g(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    shift = F.make_interval(
        F.lit(0), g(2) - 1, F.lit(0), g(3) - 1, g(4), g(5), g(6).cast("decimal(18,6)")
    )
    ts = base + shift
    return F.when(
        text.rlike(_LENIENT_TIME) & F.year(ts).between(1, 9999),
        F.substring(ts.cast("string"), 1, 19),
    )


def post_time(text: Column) -> Column:
    """Normalise post-time text to 'yyyy-MM-dd HH:mm:ss'; '' when it cannot be read.

    Text with a capital 'E' is epoch milliseconds in scientific notation; other
    text must start with a lenient 'y-M-d H:m:s'.  Independent of the session zone.
    """
    return F.coalesce(
        F.when(text.contains("E"), _epoch_ms_text(text)).otherwise(_lenient_time_text(text)),
        F.lit(""),
    )


def post_time_v1(text: Column) -> Column:
    """Older rule: only text with a capital 'E' is converted; other text passes through."""
    return F.when(text.contains("E"), _epoch_ms_text(text)).otherwise(text)


def singer_fields(singer_info: Column) -> dict[str, Column]:
    """Names and ids of the first two singers of a JSON array of ``{"name","id"}``.

    An array too short gives ''; a missing key, a non-object element, a
    non-array or null gives null.
    """
    n = F.json_array_length(singer_info)

    def pick(i, key):
        return F.when(n <= i, F.lit("")).when(
            n > i, F.get_json_object(singer_info, f"$[{i}].{key}")
        )

    return {
        "singer1": pick(0, "name"),
        "singer1id": pick(0, "id"),
        "singer2": pick(1, "name"),
        "singer2id": pick(1, "id"),
    }


def singer_fields_v1(singer_info: Column) -> dict[str, Column]:
    """Older token rule: strip the outer characters and JSON marks, split on ','.

    Two tokens give the first singer's name and id (the text after ':' when the
    token is exactly one non-empty 'key:value'); four tokens blank all four
    fields; any other count, null, the text 'null' or no comma gives nulls.
    """
    usable = singer_info.isNotNull() & (singer_info != "null") & singer_info.contains(",")
    inner = F.substring(singer_info, F.lit(2), F.length(singer_info) - 2)
    tokens = F.split(F.translate(inner, '{}"', ""), ",", -1)
    n = F.size(tokens)

    def value_of(i):
        parts = F.split(F.get(tokens, i), ":", -1)
        ok = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
        return F.when(ok, F.get(parts, 1)).otherwise(F.lit(""))

    def field(two_tokens):
        return F.when(usable & (n == 2), two_tokens).when(usable & (n == 4), F.lit(""))

    return {
        "singer1": field(value_of(0)),
        "singer1id": field(value_of(1)),
        "singer2": field(F.lit("")),
        "singer2id": field(F.lit("")),
    }


def _product_type_tokens(text: Column) -> Column:
    """Tokens of a product-type list as ints truncated toward zero; null for a bad token."""
    tokens = F.split(F.translate(text, "[]", ""), ",", -1)
    return F.transform(tokens, lambda v: F.when(v.rlike(DECIMAL), v.try_cast("double").try_cast("int")))


def product_types(text: Column) -> Column:
    """Integer list of product types, read up to the first bad token; null or '[]' gives []."""
    ints = _product_type_tokens(text)
    first_bad = F.array_position(
        F.concat(F.transform(ints, lambda v: v.isNull()), F.array(F.lit(True))), True
    )
    return F.coalesce(
        F.slice(ints, F.lit(1), (first_bad - 1).cast("int")),
        F.array().cast("array<int>"),
    )


def product_types_v1(text: Column) -> Column:
    """Older rule: all tokens must be numbers, else null; an empty list is null too."""
    ints = _product_type_tokens(text)
    stripped = F.translate(text, "[]", "")
    return F.when(
        (stripped != "") & F.forall(ints, lambda v: v.isNotNull()), ints
    )
