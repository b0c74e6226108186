"""Raw-line validation: the Spark parser against the plain-Python rules, and hand-made lines."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from listenlake.operators.parse import classify_lines, parse_listen_lines, quarantine_bad_lines
from listenlake.sources.tables import read_raw_lines
from tests import brute_force

# Made-up lines for the test: ids, names and times are invented.
A1 = "aaaaaaaa-0000-4000-8000-000000000001"
C1 = "cccccccc-0000-4000-8000-000000000001"
HAND_LINES = [
    '{"user_name":"ann","listened_at":1551398400,"track_metadata":{"artist_name":"Alpha","additional_info":'
    '{"artist_msid":"%s","recording_msid":"%s","tracknumber":"07","tags":["a",null,"a"]}}}' % (A1, C1),
    '{"user_name":"ann","user_name":"bob","listened_at":"1551398400.9","track_metadata":{"release_name":null,'
    '"additional_info":{"artist_msid":"%s","recording_msid":"%s","tracknumber":7.5}}}' % (A1.upper(), C1),
    '{"user_name":"ann","listened_at":1551398400,"track_metadata":{"additional_info":'
    '{"artist_msid":"%s","recording_msid":"%s"}}} trailing' % (A1, C1),
    '{"user_name":"ann","listened_at":1551398400,"track_metadata":{"additional_info":'
    '{"artist_msid":"%s","recording_msid":"%s"}}}]' % (A1, C1),
    '{"user_name":"ann","listened_at":1551398400,"track_metadata":{"additional_info":'
    '{"artist_msid":"%s","recording_msid":"%s"}}},{}' % (A1, C1),
    '{"user_name":42,"listened_at":1,"track_metadata":{}}',
    '{"user_name":"x","listened_at":1551398400000,"track_metadata":{}}',
    '{"user_name":"x","listened_at":"soon","track_metadata":{}}',
    '{"user_name":"x","listened_at":true,"track_metadata":{}}',
    '{"user_name":"x","listened_at":1,"track_metadata":{"additional_info":{"recording_msid":"%s"}}}' % C1,
    '{"user_name":"x","listened_at":1,"track_metadata":{"additional_info":null}}',
    '{"user_name":"x","listened_at":null,"track_metadata":{}}',
    '{"user_name":"x","track_metadata":{}}',
    "{'user_name':'x','listened_at':1,'track_metadata':{}}",
    "   ", "", "[1,2]", "null", "42", '"s"', '{"a":NaN}',
    '  {"user_name":"t\\u00e9","listened_at":-1.5,"track_metadata":{"track_name":null,"additional_info":'
    '{"artist_msid":"%s","recording_msid":"%s","release_msid":"","tracknumber":"99999999999"}}}  ' % (A1, C1),
]


def _spark_rows(spark, lines_df):
    out = classify_lines(lines_df).drop("_v", "value").collect()
    return {r.line_id: r for r in out}


def _compare(spark, lines_df, values):
    got = _spark_rows(spark, lines_df)
    assert len(got) == len(values)
    for line_id, value in values.items():
        reason, fields = brute_force.classify(value)
        row = got[line_id]
        assert row.reason == reason, (line_id, value, row.reason, reason)
        if fields:
            for k, want in fields.items():
                assert getattr(row, k) == want, (line_id, k, getattr(row, k), want)


def test_hand_made_lines(spark):
    values = dict(enumerate(HAND_LINES))
    df = spark.createDataFrame([(i, "landing/x.ndjson", v) for i, v in values.items()],
                               "line_id long, landing_file string, value string")
    _compare(spark, df, values)
    reasons = {r.line_id: r.reason for r in quarantine_bad_lines(df).collect()}
    assert reasons[2] == reasons[3] == reasons[4] == "malformed_json"
    assert reasons[5] == "null_required" and reasons[6] == "bad_timestamp"
    accepted = {r.line_id: r for r in parse_listen_lines(df).collect()}
    assert accepted[1].user_name == "bob" and accepted[1].tracknumber == 7
    assert accepted[1].release_name is None and accepted[0].release_name == ""
    assert accepted[0].tags == ["a", "a"]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_parser_matches_plain_python_rules(spark, scale, request):
    tables = request.getfixturevalue(scale)
    values = {r["line_id"]: r["value"] for r in pq.read_table(f"{tables}/listen_lines.parquet").to_pylist()}
    _compare(spark, read_raw_lines(spark, tables), values)


def test_every_line_in_exactly_one_output(spark, small):
    lines = read_raw_lines(spark, small)
    ok = parse_listen_lines(lines).select("line_id")
    bad = quarantine_bad_lines(lines).select("line_id")
    assert ok.count() + bad.count() == lines.count()
    assert ok.intersect(bad).count() == 0
