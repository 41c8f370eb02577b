"""Validating raw JSON lines of post records.

Lines are parsed into Spark's VARIANT type, which keeps the JSON type of
every member, so a number and a numeric string are told apart without any
Python code.  A line is a valid post when, with white space around it
ignored, it is a JSON object without a ``delete`` or ``limit`` member, its
``id`` is a JSON integer within signed 64 bits and its ``created_at`` is a
string of the form ``EEE MMM dd HH:mm:ss +0000 yyyy`` (English names, UTC).
The day's name need not fit the date: the date alone fixes the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations of the post time format.
DAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIME_FORM = rf"^({DAYS}) ({MONTHS}) \d{{2}} \d{{2}}:\d{{2}}:\d{{2}} \+0000 \d{{4}}$"
# The same time without the day name, which Spark patterns cannot parse.  The
# offset is parsed (Z), so the instant does not depend on the session time zone.
TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Reasons a line is rejected, in the order they are tested.
REASONS = ["blank", "malformed", "notice", "missing_id", "bad_id", "missing_time", "bad_time"]


def trimmed(line: Column) -> Column:
    """The line without surrounding white space (carriage returns included)."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def only_value(text: Column) -> Column:
    """The variant that ``text`` holds, or null if it isn't one complete JSON value and nothing else.

    The parser stops after the first value.  Whatever follows it breaks
    either a list or an object that is put around the text.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_list.isNotNull(), F.variant_get(in_object, "$.v", "variant"))


def member(v: Column, path: str) -> Column:
    """A member of a variant as a variant; SQL null when missing."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a variant as Spark names it (STRING, BIGINT, OBJECT<...>, VOID ...)."""
    return F.schema_of_variant(v)


def absent(v: Column) -> Column:
    """True when a member is missing or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def typed(v: Column, kind: str, as_type: str) -> Column:
    """The member's value when its JSON type is ``kind``, else null."""
    return F.when(json_type(v) == F.lit(kind), F.try_variant_get(v, "$", as_type))


def post_time(v: Column) -> Column:
    """The parsed ``created_at`` member, or null when it is not a valid time string."""
    text = typed(v, "STRING", "string")
    return F.when(text.rlike(TIME_FORM), F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(TIME_PATTERN)))
