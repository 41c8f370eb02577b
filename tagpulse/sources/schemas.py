"""Declared schemas of the inputs.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

# A raw post record as the live feed delivers it.
FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
    ]
)

# An archived record: the raw post plus the capture batch that saved it.
ARCHIVED = T.StructType(
    FEED.fields
    + [
        T.StructField("batch_dir", T.StringType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)

# One line of a landed JSON-lines file.
LANDED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Tracked keywords per stream.
KEYWORD_LIST = T.StructType(
    [
        T.StructField("keyword_id", T.LongType()),
        T.StructField("stream_name", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

# The flat post schema every operator works on; extra columns may follow.
POST_COLUMNS = ["post_id", "created_at", "screen_name", "text"]

FEED_COLUMNS = [f.name for f in FEED.fields]
ARCHIVED_COLUMNS = [f.name for f in ARCHIVED.fields]
