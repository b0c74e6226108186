"""Schema-inferring scans merge fields by name and skip bad lines; profile comparison finds differences."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from listenlake.plans.compare import compare_tables
from listenlake.sources.inferred import inferred_events, read_ndjson_inferred, scan_ndjson_inferred, stage_inferred

# Made-up lines for the test.
LINES = ['{"user_name":"a","listened_at":1,"extra":{"x":1}}', '{"user_name":"b","listened_at":"2"}',
         "{'user_name':'c'}", '{"user_name":"d"} tail', "", '{"other":true}']


def test_scan_of_lines_merges_fields_and_skips_bad_lines(spark):
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(LINES)], "line_id long, landing_file string, value string")
    out = scan_ndjson_inferred(df)
    assert sorted(out.columns) == ["extra", "line_id", "listened_at", "other", "user_name"]
    rows = {r.line_id: r for r in out.collect()}
    assert set(rows) == {0, 1, 5}
    assert rows[0].extra.x == 1 and rows[1].extra is None and rows[5].other is True
    assert rows[0].user_name == "a"


def test_file_scan_unions_by_name_and_drops_malformed(spark):
    folder = tempfile.mkdtemp(prefix="ndjson-", dir="/tmp")
    with open(os.path.join(folder, "a.ndjson"), "w", encoding="utf-8") as fh:
        fh.write('{"user_name":"a","listened_at":1}\n{"user_name": \n')
    with open(os.path.join(folder, "b.ndjson"), "w", encoding="utf-8") as fh:
        fh.write('{"user_name":"b","track_metadata":{"track_name":"T"}}\n')
    out = read_ndjson_inferred(spark, folder)
    assert set(out.columns) == {"user_name", "listened_at", "track_metadata"}
    assert sorted(r.user_name for r in out.collect()) == ["a", "b"]


def test_compare_tables_reports_one_sided_and_differing_keys(spark):
    t = dt.datetime(2020, 1, 1)
    a = spark.createDataFrame([("k1", "Alpha", t), ("k2", "Beta", t), ("k3", "", t)],
                              "artist_msid string, artist_name string, created_at timestamp_ntz")
    b = spark.createDataFrame([("k1", "Alpha", t), ("k2", "BETA", t), ("k4", "Delta", t)],
                              "artist_msid string, artist_name string, created_at timestamp_ntz")
    got = {(r.key, r.status, tuple(r.differing_columns)) for r in compare_tables("artists", a, b).collect()}
    assert got == {('["k2"]', "attributes_differ", ("artist_name",)), ('["k3"]', "only_line_loader", ()),
                   ('["k4"]', "only_bulk_loader", ())}


def test_staging_is_created_once(spark):
    from listenlake.sources.inferred import stage_inferred
    path = tempfile.mkdtemp(prefix="stage-", dir="/tmp") + "/staged"
    first = spark.createDataFrame([(0, "f", '{"user_name":"a"}')], "line_id long, landing_file string, value string")
    second = spark.createDataFrame([(0, "f", '{"user_name":"b"}')], "line_id long, landing_file string, value string")
    assert [r.user_name for r in stage_inferred(first, path).collect()] == ["a"]
    assert [r.user_name for r in stage_inferred(second, path).collect()] == ["a"]


def test_field_that_is_always_null_can_be_staged(spark, tmp_path):
    """Made-up lines in which one field and one list never hold a value."""
    lines = spark.createDataFrame([(1, '{"a": null, "b": 1, "c": [null]}'), (2, '{"a": null, "b": 2}')], "line_id long, value string")
    rows = stage_inferred(lines, str(tmp_path / "staged")).orderBy("line_id").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [(None, 1, [None]), (None, 2, None)]


def test_fields_with_clashing_names_all_survive(spark, tmp_path):
    """Made-up lines whose names differ in case only, equal ``line_id``, or need quoting."""
    values = ['{"user_name": "a", "line_id": 7, "x": {"Ab": 1, "ab": 2}}', '{"User_Name": "B", "user_name": "b", "a.b, <c>`": {"k:1": [1]}}',
              json.dumps({"user_name": 5, "it's \"": True, "e": {}})]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    staged = stage_inferred(lines, str(tmp_path / "staged"))
    names = {f.metadata.get("json_field"): f.name for f in staged.schema.fields}
    assert names == {None: "line_id", "user_name": "user_name", "User_Name": "User_Name_2", "line_id": "line_id_2", "x": "x", "e": "e",
                     "a.b, <c>`": "a.b, <c>`", "it's \"": "it's \""}
    rows = {r["line_id"]: r for r in staged.collect()}
    assert (rows[1]["User_Name_2"], rows[0]["User_Name_2"], rows[0]["line_id_2"], rows[2]["it's \""]) == ("B", None, 7, True)
    assert rows[1]["a.b, <c>`"]["k:1"] == [1] and rows[0]["x"].toPython() == {"Ab": 1, "ab": 2}
    events = {r["line_id"]: r for r in inferred_events(staged).collect()}
    assert [events[i]["user_name"] for i in range(3)] == ["a", "b", "5"] and events[0]["track_metadata"] is None
