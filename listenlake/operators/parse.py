"""Validate raw listen lines and flatten the accepted ones (the line-loader rules).

A line is accepted when it is one standard JSON object (a repeated key keeps its last
value) with ``user_name`` a string, ``listened_at`` a number or numeric text whose floor
is a Unix second in years 1 to 9999, ``track_metadata`` an object, and
``additional_info`` holding UUID-shaped ``recording_msid`` and ``artist_msid``.
Otherwise the first failing reason of ``REJECT_REASONS`` applies. Everything runs as
built-in column expressions in one pass over the lines: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions import json_fields as J
from listenlake.functions.ids import is_uuid, uuid_or_null
from listenlake.functions.times import epoch_in_range, epoch_to_ntz

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_key", "null_required", "bad_timestamp",
                  "bad_recording_msid", "bad_artist_msid"]

# Text that counts as a number: optional sign, digits, optional point and digits.
NUMERIC_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

PARSED_COLUMNS = ["line_id", "landing_file", "user_name", "listened_at", "artist_name", "track_name",
                  "release_name", "artist_msid", "release_msid", "recording_msid", "release_mbid",
                  "recording_mbid", "release_group_mbid", "track_mbid", "isrc", "spotify_id",
                  "tracknumber", "tags"]

_AI = "$.track_metadata.additional_info"


def _epoch_seconds(la: Column) -> Column:
    """Whole seconds (floor) of a numeric or numeric-text ``listened_at`` variant, else NULL."""
    exact = "decimal(38,18)"
    from_number = F.try_variant_get(la, "$", exact)
    text = J.as_text(la)
    from_text = F.when(text.rlike(NUMERIC_TEXT), text.try_cast(exact))
    value = F.when(J.is_number(la), from_number).when(J.is_string(la), from_text)
    return F.floor(value)


def clean_tracknumber(text: Column) -> Column:
    """Integer part of text like ``-3``, ``07`` or ``7.0`` when it fits INT; anything else NULL."""
    return F.when(text.rlike(NUMERIC_TEXT),
                  F.regexp_extract(text, r"\A[+-]?[0-9]+", 0).try_cast("int"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (NULL when accepted) and its cleaned fields.

    ``lines`` has ``line_id``, ``landing_file`` and ``value``; other columns pass through.
    """
    value = F.col("value")
    v = F.col("_v")
    staged = lines.withColumn("_v", F.try_parse_json(value))
    un, la, tm = J.field(v, "$.user_name"), J.field(v, "$.listened_at"), J.field(v, "$.track_metadata")
    ai = J.field(v, _AI)
    rec_text, art_text = J.as_text(v, f"{_AI}.recording_msid"), J.as_text(v, f"{_AI}.artist_msid")
    staged = staged.withColumn("_secs", _epoch_seconds(la))
    secs = F.col("_secs")
    reason = (F.when(~J.is_single_json_object(value, v), F.lit("malformed_json"))
              .when(un.isNull() | la.isNull() | tm.isNull(), F.lit("missing_key"))
              .when(~J.is_string(un) | F.is_variant_null(la) | ~J.is_object(tm), F.lit("null_required"))
              .when(secs.isNull() | ~epoch_in_range(secs), F.lit("bad_timestamp"))
              .when(~J.is_object(ai) | ~is_uuid(rec_text), F.lit("bad_recording_msid"))
              .when(~is_uuid(art_text), F.lit("bad_artist_msid")))
    release_name = F.when(J.field(v, "$.track_metadata.release_name").isNull(), F.lit("")).otherwise(
        J.as_text(v, "$.track_metadata.release_name"))
    tags = F.coalesce(F.try_variant_get(v, f"{_AI}.tags", "array<string>"), F.array().cast("array<string>"))
    out = staged.select(
        *[c for c in lines.columns],
        reason.alias("reason"),
        J.as_text(v, "$.user_name").alias("user_name"),
        F.when(secs.isNotNull() & epoch_in_range(secs), epoch_to_ntz(secs.cast("long"))).alias("listened_at"),
        F.coalesce(J.as_text(v, "$.track_metadata.artist_name"), F.lit("")).alias("artist_name"),
        F.coalesce(J.as_text(v, "$.track_metadata.track_name"), F.lit("")).alias("track_name"),
        release_name.alias("release_name"),
        uuid_or_null(art_text).alias("artist_msid"),
        uuid_or_null(J.as_text(v, f"{_AI}.release_msid")).alias("release_msid"),
        uuid_or_null(rec_text).alias("recording_msid"),
        uuid_or_null(J.as_text(v, f"{_AI}.release_mbid")).alias("release_mbid"),
        uuid_or_null(J.as_text(v, f"{_AI}.recording_mbid")).alias("recording_mbid"),
        uuid_or_null(J.as_text(v, f"{_AI}.release_group_mbid")).alias("release_group_mbid"),
        uuid_or_null(J.as_text(v, f"{_AI}.track_mbid")).alias("track_mbid"),
        J.as_text(v, f"{_AI}.isrc").alias("isrc"),
        J.as_text(v, f"{_AI}.spotify_id").alias("spotify_id"),
        clean_tracknumber(J.as_text(v, f"{_AI}.tracknumber")).alias("tracknumber"),
        F.filter(tags, lambda t: t.isNotNull()).alias("tags"),
        v.alias("_v"),
    )
    return out


def keep_rows(df: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, with ``columns``.

    A plain ``where`` on a parsed field would be pushed below the projection that parses
    the JSON, inlining the parse into every reference in the predicate. Exploding a
    one-element array that is NULL for dropped rows selects the same rows while the parse
    stays in its projection and runs once per line.
    """
    packed = F.when(keep, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines only, one row per line (repeats included), in the parsed columns."""
    return keep_rows(classify_lines(lines), F.col("reason").isNull(), PARSED_COLUMNS)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``line_id, landing_file, value, reason`` with the first failing reason."""
    return keep_rows(classify_lines(lines), F.col("reason").isNotNull(),
                     ["line_id", "landing_file", "value", "reason"])


def invalid_id_report(lines: DataFrame) -> DataFrame:
    """Accepted lines' non-empty optional mbids that are not UUID-shaped: ``line_id, field, value``.

    Values that are not JSON strings are reported as their JSON text.
    """
    fields = ["recording_mbid", "release_mbid", "track_mbid"]
    c = keep_rows(classify_lines(lines), F.col("reason").isNull(), ["line_id", "_v"])
    v = F.col("_v")
    per_field = [
        F.struct(F.lit(f).alias("field"),
                 F.when(J.is_string(J.field(v, f"{_AI}.{f}")), J.as_text(v, f"{_AI}.{f}"))
                 .otherwise(F.to_json(J.field(v, f"{_AI}.{f}"))).alias("value"),
                 F.is_variant_null(J.field(v, f"{_AI}.{f}")).alias("is_null"))
        for f in fields]
    exploded = c.select("line_id", F.explode(F.array(*per_field)).alias("x")).select("line_id", "x.*")
    return (exploded.where(F.col("value").isNotNull() & ~F.col("is_null") & (F.col("value") != "")
                           & ~is_uuid(F.col("value")))
            .select("line_id", "field", "value"))
