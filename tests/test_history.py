import datetime as dt

import pytest

from tagpulse.operators import history
from tagpulse.plans import history_queries, reference
from tests.conftest import compare_with_sql, tables_dir

POST = "post_id BIGINT, created_at TIMESTAMP, screen_name STRING, text STRING"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_history_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    compare_with_sql(history_queries.merged_history_trends(spark, folder), reference.sql("merged_history_trends"), folder)


def test_posts_are_added_once_in_any_order(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    far = 3 * history.HOUR_OF_IDS
    # Made-up posts: an edited text and a null make posts of their own, another author doesn't.
    first = [(1, at, "ann", "#a"), (1, at, "bob", "#a"), (1, at, "ann", "#b"), (2, None, None, None), (far, at, "cy", "")]
    later = [(2, None, "ann", None), (1, at, "aaa", "#a"), (None, at, "ann", "#a"), (3, at, "ann", "#c")]
    want = {(1, at, "#a", "aaa"), (1, at, "#b", "ann"), (2, None, None, "ann"), (far, at, "", "cy"), (None, at, "#a", "ann"), (3, at, "#c", "ann")}
    for name, batches in {"one": [first, later, first], "other": [later, first]}.items():
        table = f"{tmp_path}/{name}"
        for rows in batches:
            written = history.add_posts(spark, spark.createDataFrame(rows, POST), table)
        found = [tuple(row) for row in history.read_history(spark, table).collect()]
        assert len(found) == len(want)
        assert {(i, t and t.astimezone(dt.timezone.utc), x, s) for i, t, x, s in found} == want
    assert history.add_posts(spark, spark.createDataFrame(later[3:], POST), table) == ["0"] and "3" in written
