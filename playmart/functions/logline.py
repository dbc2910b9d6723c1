"""Client log line parsing.

A well-formed line has six ``&``-separated fields: event time, booth machine,
record type, JSON payload, client version and sequence number.  Only the type
(field 2) and the payload (field 3) are used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.schemas import PLAY_FIELDS

# Record type of a play operation.  Play-like types (its acknowledgement) contain it.
PLAY_TYPE = "KTV_SONG_PLAY_REQ"

FIELD_COUNT = 6

def split_log_line(line: Column) -> Column:
    """Fields of a log line: trailing ``&`` removed, then split on every ``&``.

    Empty fields inside the line are kept; an empty line gives one empty field.
    ``\\z`` anchors at the very end, so a trailing carriage return is kept.
    """
    return F.split(F.regexp_replace(line, r"&+\z", ""), "&", -1)


def parse_payload(payload: Column, fields: tuple[str, ...]) -> Column:
    """Parse a JSON payload into a struct of ``fields``, as text.

    A JSON string gives its decoded value, a number its literal text, a missing
    key or JSON null gives null.  The struct's ``_corrupt_record`` is set (or the
    whole struct is null) when the payload is not a JSON object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1  # no text after the object
    schema = ", ".join(f"{c} string" for c in (*fields, "_corrupt_record"))
    return F.when(alone, F.from_json(payload, schema, {"columnNameOfCorruptRecord": "_corrupt_record"}))


def parse_play_payload(payload: Column) -> Column:
    """The ten play fields of a JSON payload; see :func:`parse_payload`."""
    return parse_payload(payload, PLAY_FIELDS)


def is_json_object(parsed: Column) -> Column:
    """True when a struct from :func:`parse_payload` came from a JSON object."""
    return parsed.isNotNull() & parsed["_corrupt_record"].isNull()


def join_fields(*cols: Column) -> Column:
    """Join values with one tab; a null value is written as the text ``null``."""
    return F.array_join(F.array(*[c.cast("string") for c in cols]), "\t", "null")


def strip_type_tag(line: Column) -> Column:
    """Remove every occurrence of the play type followed by a tab from an archived line.

    Archived text lines carried ``<type>\t<record>``; this recovers the record of
    play lines written that way.
    """
    return F.replace(line, F.lit(PLAY_TYPE + "\t"), F.lit(""))
