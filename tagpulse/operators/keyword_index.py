"""Which tracked keywords each post matches, for keyword lists of any length.

A keyword can only match a text that holds its words whole, so keywords are
filed under their longest word (or symbol) and joined with the words of each
post.  Only such candidates are tested against the keyword itself.  The join
is planned by the measured size of the lists: short ones are sent to every
task, long ones are shuffled by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions.keywords import WORD_CHARS, clean_keyword


def pieces(text: Column) -> Column:
    """The distinct words and single symbols of a text, so folded that pieces equal but for case are equal."""
    found = F.regexp_extract_all(text, F.lit(rf"[{WORD_CHARS}]+|[^{WORD_CHARS}\s]"), F.lit(0))
    # Some letters agree only in upper case (the two small sigmas), others only in lower case (the Kelvin sign and k).
    # The dotted capital I, which matches an i, would become two characters.
    return F.array_distinct(F.transform(found, lambda piece: F.lower(F.translate(F.upper(piece), "İ", "I"))))


def filed_keywords(keyword_lists: DataFrame) -> DataFrame:
    """Active keywords with the piece they are filed under and their pattern: (keyword_id, stream_name, piece, pattern)."""
    keyword = clean_keyword("keyword")
    longest = F.array_min(F.transform(pieces(keyword), lambda p: F.struct((-F.length(p)).alias("order"), p.alias("piece"))))
    quoted = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(rf"(?iu)(?<![{WORD_CHARS}])"), quoted, F.lit(rf"(?![{WORD_CHARS}])"))
    active = keyword_lists.where(F.col("removed_at").isNull() & (F.length(keyword) > 0))
    return active.select("keyword_id", "stream_name", longest["piece"].alias("piece"), pattern.alias("pattern"))


def keyword_matches(posts: DataFrame, keyword_lists: DataFrame, text_col: str = "text") -> DataFrame:
    """Posts with ``keyword_id`` and ``stream_name``: a row for each post and active keyword that match."""
    candidates = posts.withColumn("piece", F.explode(pieces(F.col(text_col)))).join(filed_keywords(keyword_lists), "piece")
    return candidates.where(F.regexp_like(F.col(text_col), F.col("pattern"))).drop("piece", "pattern")


def keyword_yield(posts: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """What each active keyword brings in: (keyword_id, stream_name, posts, authors, only_posts).

    ``authors`` counts distinct non-null ``screen_name``; ``only_posts`` are
    those that no other keyword of the stream matches.  Keywords without a
    match have zeros.  Matches are counted by author first, so a keyword that
    most posts match is spread over its authors.
    """
    numbered = posts.select(F.monotonically_increasing_id().alias("row"), "screen_name", "text")
    hits = keyword_matches(numbered, keyword_lists).drop("text")
    alone = F.count(F.lit(1)).over(Window.partitionBy("row", "stream_name")) == 1
    by_author = hits.withColumn("alone", alone.cast("bigint")).groupBy("keyword_id", "screen_name").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("alone").alias("only_posts")
    )
    counts = by_author.groupBy("keyword_id").agg(
        F.sum("posts").alias("posts"), F.count("screen_name").alias("authors"), F.sum("only_posts").alias("only_posts")
    )
    listed = filed_keywords(keyword_lists).select("keyword_id", "stream_name")
    return listed.join(counts, "keyword_id", "left").na.fill(0, ["posts", "authors", "only_posts"])
