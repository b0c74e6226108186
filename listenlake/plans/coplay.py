"""Groups of artists that the same users play.

Two artists are linked when enough users played both. Counting all pairs of artists within
each user would cost the square of a busy user's artists, so most pairs are never formed:

1. Every artist is first compared only with a few hubs, the artists with the most users. That
   takes a fixed number of pairs for each user and artist, and joins most artists to one large
   group. Pairs inside it cannot change the groups any more.
2. The artists left outside look for partners among what their users played. Of the users of
   an artist, the busiest ones (one fewer than the users a link needs) are not searched: a
   linked partner shares at least one of the others. They are counted afterwards, for the
   pairs found. So the busiest users of all form no pairs in this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.components import connected_components
from listenlake.operators.keys import canonical_tracks, spread
from listenlake.session import configure_session, stage
from listenlake.sources.tables import read_listens, read_tracks

HUBS = 32


def _hub_links(played: DataFrame, hubs: DataFrame, shared_users: int) -> DataFrame:
    """(a, b): each artist with the hubs that enough of its users played too."""
    of_user = played.join(F.broadcast(hubs), "artist").groupBy("user_name").agg(F.collect_list("artist").alias("hubs"))
    pairs = played.join(spread(of_user), "user_name").select(F.col("artist").alias("a"), F.explode("hubs").alias("b"))
    return pairs.where(F.col("a") != F.col("b")).groupBy("a", "b").count().where(F.col("count") >= shared_users).select("a", "b")


def _outside_links(played: DataFrame, outside: DataFrame, shared_users: int) -> DataFrame:
    """(a, b): the artists ``b`` outside the large group with all artists that enough of their users played.

    ``played`` has the number of artists of each user as ``breadth``, and the ``part`` of each artist.
    """
    theirs = stage(played.join(spread(outside), "artist", "left_semi"), "outside-artists")
    busiest = Window.partitionBy("artist").orderBy(F.desc("breadth"), "user_name")
    skipped = stage(theirs.withColumn("place", F.row_number().over(busiest)).where(F.col("place") < shared_users).select(
        F.col("artist").alias("b"), "user_name"), "busiest-users")
    searched = theirs.select(F.col("artist").alias("b"), "user_name", F.col("part").alias("of")).join(
        skipped, ["b", "user_name"], "left_anti")
    every = played.select(F.col("artist").alias("a"), "user_name", "part")
    found = stage(searched.join(every, "user_name").where(F.col("part") != F.col("of")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n")), "shared-users")
    more = found.join(skipped, "b").join(every, ["a", "user_name"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("more"))
    return found.join(more, ["a", "b"], "left").where(
        F.col("n") + F.coalesce("more", F.lit(0)) >= shared_users).select("a", "b")


def artist_coplay_components(listens: DataFrame, tracks: DataFrame, shared_users: int = 3, hubs: int = HUBS) -> DataFrame:
    """(artist_msid, component_id, component_size) of every played artist.

    Artists are linked when at least ``shared_users`` users played both; ``component_id`` is the
    smallest artist that links reach. An artist without links is by itself.
    """
    known = spread(canonical_tracks(tracks).select("recording_msid", F.col("artist_msid").alias("artist")))
    played = stage(listens.select("user_name", "recording_msid").distinct().join(known, "recording_msid").select(
        "user_name", "artist").distinct(), "played-artists")
    artists = stage(played.groupBy("artist").agg(F.count("user_name").alias("users")), "artists")
    shared = F.col("users") >= shared_users  # no other artist can have a link
    linkable = stage(played.join(spread(artists.where(shared)), "artist").select("user_name", "artist"), "linkable-artists")
    top = artists.where(shared).orderBy(F.desc("users"), "artist").limit(hubs).select("artist")
    first = stage(_hub_links(linkable, top, shared_users), "hub-links")
    parts = connected_components(first, "a", "b")
    placed = stage(artists.where(shared).join(parts, F.col("artist") == F.col("node"), "left").select(
        "artist", F.coalesce("component", "artist").alias("part")), "artist-parts")
    largest = placed.groupBy("part").count().orderBy(F.desc("count"), "part").limit(1).select("part")
    outside = placed.join(F.broadcast(largest), "part", "left_anti").select("artist")
    breadth = linkable.groupBy("user_name").agg(F.count(F.lit(1)).alias("breadth"))
    marked = stage(linkable.join(spread(breadth), "user_name").join(spread(placed), "artist"), "placed-artists")
    links = first.union(_outside_links(marked, outside, shared_users))
    named = stage(artists.join(connected_components(links, "a", "b"), F.col("artist") == F.col("node"), "left").select(
        F.col("artist").alias("artist_msid"), F.coalesce("component", "artist").alias("component_id")), "coplay-components")
    sizes = named.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component_id").select("artist_msid", "component_id", "component_size")


def artist_coplay_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of artists that at least three users both played, over all stored listens."""
    spark = configure_session(spark)
    return artist_coplay_components(read_listens(spark, tables_dir), read_tracks(spark, tables_dir))
