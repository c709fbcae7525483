"""Archive backfill and suggestions from listening order."""

import tempfile

import pytest
from pyspark.sql import functions as F

from riffle.plans import backfill, sequence
from riffle.streaming.plays import play_fields
from tests.compare import check, norm
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suggestions_match_reference_sql(spark, sf):
    base = data_dir(sf)
    check(sequence.next_track_suggestions(spark, base), base, sequence.NEXT_TRACK_SUGGESTIONS_SQL)


def test_steps_across_midnight(spark):
    plays = spark.sql("""SELECT 1L AS user_id, play_id, track_id, at AS played_at FROM VALUES
        (1L, 'a', timestamp'2026-01-01 23:54:00'), (2L, 'b', timestamp'2026-01-01 23:55:00'), (3L, 'c', timestamp'2026-01-02 00:05:00'),
        (4L, 'd', timestamp'2026-01-02 00:15:01'), (5L, 'e', timestamp'2026-01-05 00:00:00') AS t(play_id, track_id, at)""")
    assert sorted(map(tuple, sequence.steps(plays).collect())) == [("a", "b"), ("b", "c")]


def test_backfill_adds_each_missing_play_once(spark):
    base, archive = data_dir("sf0.01"), tempfile.mkdtemp(prefix="riffle-archive-") + "/plays"
    history = spark.read.parquet(f"{base}/play_history.parquet").where(F.col("play_id") % 3 != 0)
    feed = spark.read.parquet(f"{base}/play_feed.parquet")
    known = {r.play_id for r in history.select("play_id").distinct().collect()}
    want = {}
    fields = ["user_id", "played_at", "track_id", "track_name", "artist_name", "album_image", "tempo", "mode"]
    for r in play_fields(feed).where("_valid AND play_id IS NOT NULL").orderBy("timestamp", "partition", "offset").collect():
        if r.play_id not in known:
            row = want.setdefault(r.play_id, dict.fromkeys(fields) | {"sent_at": r.timestamp, "messages": 0})
            row["messages"] += 1
            for f in fields:
                if row[f] is None and r[f] == r[f]:
                    row[f] = r[f]
    plays = backfill.missing_plays(feed, history)
    got = {r.play_id: {k: norm(r[k]) for k in [*fields, "sent_at", "messages"]} for r in plays.collect()}
    assert got == {i: {k: norm(v) for k, v in row.items()} for i, row in want.items()} != {}

    added = backfill.backfill_play_archive(spark, base, archive)
    both = spark.read.parquet(f"{base}/play_history.parquet").unionByName(spark.read.parquet(archive))
    assert spark.read.parquet(archive).count() == added.count()
    assert backfill.missing_plays(feed, both).isEmpty()
