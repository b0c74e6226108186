"""Reports on raw lines against a plain-Python statement of what they list."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from listenlake.operators.parse import invalid_id_report
from listenlake.plans.lines import parse_listen_lines_job
from listenlake.sources.tables import read_raw_lines
from tests.brute_force import UUID, _text, classify


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_invalid_ids(spark, scale, request):
    lines = read_raw_lines(spark, request.getfixturevalue(scale))
    want = []
    for r in lines.collect():
        if classify(r["value"] or "")[0] is None:
            info = json.loads(r["value"], parse_float=Decimal)["track_metadata"]["additional_info"]
            want += [(r["line_id"], field, text) for field in ("recording_mbid", "release_mbid", "track_mbid")
                     for text in [_text(info.get(field))] if text and not UUID.fullmatch(text)]
    assert sorted(map(tuple, invalid_id_report(lines).collect())) == sorted(want) != []
