"""Seeded mutations of real lines: the Spark parser and the plain-Python rules agree on every one."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq

from listenlake.operators.parse import classify_lines
from tests import brute_force

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
TEXT_FIELDS = {"artist_name", "track_name", "release_name", "isrc", "spotify_id"}


def _exponent_number_text(text):
    return isinstance(text, str) and "E" in text.upper() and text.replace("E", "").replace("e", "").replace(
        "+", "").replace("-", "").replace(".", "").isdigit()


def _retype(rng, value):
    return rng.choice([None, True, 0, -1, 1.5, 1556732471.25, "1556732471", "1.5e9", "soon", "", [], {},
                       [value], {"v": value}, 1e300, 99999999999999999999, " 1556732471", UUID, UUID.upper(),
                       "éさ", 1556732471000, -62135596801, 253402300799, 253402300800])


def _mutate_obj(rng, obj):
    obj = json.loads(json.dumps(obj))
    tm = obj.get("track_metadata") if isinstance(obj.get("track_metadata"), dict) else None
    ai = tm.get("additional_info") if tm and isinstance(tm.get("additional_info"), dict) else None
    for _ in range(rng.randint(1, 3)):
        target = rng.choice(["top", "tm", "ai"])
        holder = {"top": obj, "tm": tm, "ai": ai}[target]
        if holder is None:
            continue
        key = rng.choice(list(holder) + ["tags", "tracknumber", "release_name", "artist_msid", "recording_msid"])
        action = rng.random()
        if action < 0.3:
            holder.pop(key, None)
        else:
            holder[key] = _retype(rng, holder.get(key))
    return obj


def _mutate_text(rng, text):
    kind = rng.random()
    if kind < 0.1:
        return text[: rng.randint(0, len(text))]
    if kind < 0.2:
        return text + rng.choice([" x", "}", "]", ",{}", "\n", " \t", "{}", "null"])
    if kind < 0.3:
        return text.replace('"', "'", rng.randint(1, 3))
    if kind < 0.4:
        return text[:-1] + ',"user_name":"dup"}'
    if kind < 0.45:
        return "  " + text + "\r\n"
    if kind < 0.5:
        return text.replace("1", "\\u0031", 1) if '"1' in text else text
    if kind < 0.55:
        return text.replace('"', '"\u0001', 1)
    if kind < 0.6:
        return "[" * 600 + "]" * 600
    return text


def test_mutated_lines_agree(spark, tiny):
    rng = random.Random(20190301)
    base = [r["value"] for r in pq.read_table(f"{tiny}/listen_lines.parquet").to_pylist()]
    values = []
    for i in range(1500):
        line = rng.choice(base)
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if isinstance(obj, dict) and rng.random() < 0.7:
            text = json.dumps(_mutate_obj(rng, obj), ensure_ascii=rng.random() < 0.5)
        else:
            text = line
        values.append(_mutate_text(rng, text) if rng.random() < 0.5 else text)
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "line_id long, landing_file string, value string")
    got = {r.line_id: r for r in classify_lines(df).drop("_v", "value").collect()}
    mismatches = []
    for i, v in enumerate(values):
        reason, fields = brute_force.classify(v)
        row = got[i]
        if row.reason != reason:
            mismatches.append((v[:160], row.reason, reason))
            continue
        for k, want in (fields or {}).items():
            if k in TEXT_FIELDS and _exponent_number_text(want):
                # A JSON number in exponent form kept as a text field: the rules fix no
                # spelling for it (Spark writes 1.0E300, Python 1E+300).
                continue
            if getattr(row, k) != want:
                mismatches.append((v[:160], k, getattr(row, k), want))
    assert mismatches == []
