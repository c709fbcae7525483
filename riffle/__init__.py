"""riffle: content-based music recommendation on Spark.

The library ingests and deduplicates track catalogs, archives play events,
scales and clusters audio features, searches the tracks nearest to a played
one, and maintains listener taste profiles and recommendation feeds, in
batch and with Structured Streaming.

Layout:

* ``riffle.sources``   readers for tables and message topics
* ``riffle.functions`` Column expressions (JSON typing, vectors, text)
* ``riffle.operators`` DataFrame -> DataFrame building blocks
* ``riffle.plans``     end-to-end batch jobs, each ``job(spark, base)``
* ``riffle.streaming`` Structured Streaming jobs
"""

from riffle.schema import FEATURES, RADAR_FIELDS

__all__ = ["FEATURES", "RADAR_FIELDS"]
