"""Changed catalogs, untitled tracks, and messages that are not quite JSON. All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from riffle.functions import json as J
from riffle.operators.model import content_digest, ensure_track_model
from riffle.plans import recommend
from riffle.sources.tables import read_catalog


def test_text_around_a_document_is_malformed(spark):
    bodies = ['{"a":1}', ' {"a":NaN} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}, {"b":2}', '{"a":1}, "b":2', '{"a":1}] junk', '{"a":1}} junk', "{", ""]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, t string")
    good = df.where(J.is_object(F.col("t"), J.parse_variant(F.col("t")))).select("i").collect()
    assert sorted(r["i"] for r in good) == [0, 1]


def test_features_that_are_not_finite_are_written_bare(spark):
    df = spark.sql("select double('NaN') energy, double('-Infinity') tempo, 0.5d valence, 'NaN' name")
    assert df.select(J.to_json_message("*")).first()[0] == '{"energy":NaN,"tempo":-Infinity,"valence":0.5,"name":"NaN"}'


def test_a_changed_catalog_is_trained_anew(spark, base):
    catalog = read_catalog(spark, base)
    part = catalog.where("abs(hash(id)) % 4 < 2").checkpoint()
    before, after = (ensure_track_model(spark, c, source="same place")[1] for c in (part, catalog))
    assert before.count() < after.count()
    assert content_digest(part.repartition(5)) == content_digest(part)


def test_an_untitled_top_track_does_not_recommend_itself(spark, base, tmp_path):
    folder = str(tmp_path)
    plays = spark.read.parquet(os.path.join(base, "play_history.parquet"))
    top = recommend.nearest_to_top_track(spark, base).first()["seed_track_id"]
    catalog = read_catalog(spark, base).withColumn("name", F.when(F.col("id") != top, F.col("name")))
    plays.write.parquet(f"{folder}/play_history.parquet")
    catalog.write.parquet(f"{folder}/track_catalog.parquet")
    found = recommend.nearest_to_top_track(spark, folder).collect()
    nearest = {r["name"] for r in found if r["distance"] == 0}
    assert len(found) == 5 and None not in nearest
