"""listenlake: batch and streaming ETL plus reports for music listening history on Spark.

The library turns raw NDJSON listen events into five warehouse tables (artists,
releases, tracks, track_tags, listens), checks their constraints, and computes
listening reports over them, all as DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
