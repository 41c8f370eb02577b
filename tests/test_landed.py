import pytest

from tagpulse.plans import landed_queries, reference
from tests.conftest import compare_with_sql, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    compare_with_sql(landed_queries.landed_line_quarantine(spark, folder), reference.sql("landed_line_quarantine"), folder)


def test_valid_and_rejected_cover_every_line(spark):
    folder = tables_dir("sf0.01")
    lines = landed_queries.read_landed_lines(spark, folder)
    valid = landed_queries.landed_posts(spark, folder).select("file_name", "line_no")
    rejected = landed_queries.landed_line_quarantine(spark, folder).select("file_name", "line_no")
    assert valid.join(rejected, ["file_name", "line_no"]).count() == 0
    assert valid.count() + rejected.count() == lines.count()


def test_reasons_on_made_up_lines(spark):
    # Made-up lines, one per rule, in the order the rules apply.
    from tagpulse.operators import landed

    ok_time = "Mon Mar 04 00:00:05 +0000 2024"
    cases = [
        ("  \r", "blank"),
        ('{"id": 1, "created_at": "' + ok_time, "malformed"),
        ("[1, 2]", "malformed"),
        *((f'{{"id": 7, "created_at": "{ok_time}"}}{rest}', "malformed") for rest in (" x", "{}", "]", "}", ', {}', ', "x": 2', ",")),
        ('{"delete": {"status": {"id": 1}}}', "notice"),
        ('{"limit": {"track": 3}, "id": 1, "created_at": "' + ok_time + '"}', "notice"),
        ('{"created_at": "' + ok_time + '"}', "missing_id"),
        ('{"id": null, "created_at": "' + ok_time + '"}', "missing_id"),
        ('{"id": "12", "created_at": "' + ok_time + '"}', "bad_id"),
        ('{"id": 1.5, "created_at": "' + ok_time + '"}', "bad_id"),
        ('{"id": 9223372036854775808, "created_at": "' + ok_time + '"}', "bad_id"),
        ('{"id": 7}', "missing_time"),
        ('{"id": 7, "created_at": "2024-03-04T00:00:05Z"}', "bad_time"),
        ('{"id": 7, "created_at": 1709510405}', "bad_time"),
        ('{"id": 7, "created_at": "Mon Mar 04 00:00:05 +0100 2024"}', "bad_time"),
        ('{"id": 6, "id": 7, "x": 1, "x": 2, "created_at": "Tue' + ok_time[3:] + '"}', None),
        ('{"id": -9223372036854775808, "created_at": "' + ok_time + '", "text": 5, "user": null}', None),
        ('  {"id": 7, "created_at": "' + ok_time + '", "text": "caf\\u00e9 \\ud83d\\ude00"}\r', None),
    ]
    df = spark.createDataFrame([("f", i, None, line) for i, (line, _) in enumerate(cases)],
                               "file_name string, line_no long, landed_at timestamp, line string")
    got = {r.line_no: r for r in landed.check_lines(df).collect()}
    last = len(cases) - 1
    for i, (_, reason) in enumerate(cases):
        assert got[i].reason == reason, (i, cases[i], got[i].reason)
    assert got[last - 1].post_id == -9223372036854775808 and got[last - 1].text is None and got[last - 1].screen_name is None
    assert got[last].text == "café 😀"


def test_lines_are_parsed_once(spark):
    folder = tables_dir("sf0.001")
    for query in (landed_queries.landed_line_quarantine, landed_queries.landed_posts):
        plan = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        # The text is parsed inside a list and inside an object, to find what follows it.
        assert 0 < plan.count("parseJson") <= 2, plan
