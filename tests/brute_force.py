"""Plain-Python statement of the line rules, used to check the Spark parser line by line."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
NUMERIC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
LO, HI = -62135596800, 253402300799
EPOCH = dt.datetime(1970, 1, 1)


def _no_constants(name):
    raise ValueError(name)


def _json_text(x) -> str:
    """Compact JSON text of a parsed value; numbers keep the spelling they were parsed with."""
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, Decimal)):
        return str(x)
    if isinstance(x, str):
        return json.dumps(x, ensure_ascii=False)
    if isinstance(x, list):
        return "[" + ",".join(_json_text(v) for v in x) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _json_text(v) for k, v in x.items()) + "}"


def _text(x):
    """A field as text: strings as they are, anything else as its JSON text; absent or null is None."""
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return _json_text(x)


def _uuid_or_none(x):
    return x.lower() if isinstance(x, str) and UUID.fullmatch(x) else None


def classify(value: str):
    """(reason, fields) for one raw line; fields is None for a rejected line."""
    try:
        d = json.loads(value, parse_constant=_no_constants, parse_float=Decimal)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(d, dict):
        return "malformed_json", None
    if not all(k in d for k in ("user_name", "listened_at", "track_metadata")):
        return "missing_key", None
    un, la, tm = d["user_name"], d["listened_at"], d["track_metadata"]
    if not isinstance(un, str) or la is None or not isinstance(tm, dict):
        return "null_required", None
    secs = None
    if isinstance(la, bool):
        secs = None
    elif isinstance(la, (int, Decimal)):
        secs = math.floor(Decimal(la))
    elif isinstance(la, str) and NUMERIC.fullmatch(la):
        secs = math.floor(Decimal(la))
    if secs is None or not LO <= secs <= HI:
        return "bad_timestamp", None
    ai = tm.get("additional_info")
    if not isinstance(ai, dict) or not (isinstance(ai.get("recording_msid"), str)
                                        and UUID.fullmatch(ai["recording_msid"])):
        return "bad_recording_msid", None
    if not (isinstance(ai.get("artist_msid"), str) and UUID.fullmatch(ai["artist_msid"])):
        return "bad_artist_msid", None
    tn = _text(ai.get("tracknumber"))
    number = None
    if tn is not None and NUMERIC.fullmatch(tn):
        whole = int(re.match(r"[+-]?[0-9]+", tn).group(0))
        number = whole if -2**31 <= whole < 2**31 else None
    tags = ai.get("tags")
    tags = [_text(t) for t in tags if t is not None] if isinstance(tags, list) else []
    fields = dict(
        user_name=un,
        listened_at=EPOCH + dt.timedelta(seconds=secs),
        artist_name=_text(tm.get("artist_name")) or "",
        track_name=_text(tm.get("track_name")) or "",
        release_name=_text(tm["release_name"]) if "release_name" in tm else "",
        artist_msid=ai["artist_msid"].lower(),
        release_msid=_uuid_or_none(ai.get("release_msid")),
        recording_msid=ai["recording_msid"].lower(),
        release_mbid=_uuid_or_none(ai.get("release_mbid")),
        recording_mbid=_uuid_or_none(ai.get("recording_mbid")),
        release_group_mbid=_uuid_or_none(ai.get("release_group_mbid")),
        track_mbid=_uuid_or_none(ai.get("track_mbid")),
        isrc=_text(ai.get("isrc")),
        spotify_id=_text(ai.get("spotify_id")),
        tracknumber=number,
        tags=tags,
    )
    return None, fields
