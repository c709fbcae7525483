from pyspark.sql import functions as F

from riffle.operators.catalog import feature_table
from riffle.operators.ingest import grow_catalog
from riffle.operators.releases import latest_release, model_in_service
from riffle.plans.recommend import load_model, similar_tracks_from_history
from riffle.plans.refresh import refresh_recommender, roll_out_model
from riffle.sources.tables import read_catalog, read_table
from tests.conftest import data_dir


def test_new_tracks_enter_once_as_their_first_hit(spark):
    base = data_dir("sf0.01")
    catalog, pages, lookups = read_catalog(spark, base), read_table(spark, base, "search_pages"), read_table(spark, base, "track_features")
    # Some stored tracks are taken out, so that the crawl has some to add.
    catalog = catalog.where(F.pmod(F.xxhash64("id"), F.lit(4)) > 0).checkpoint()
    grown = grow_catalog(catalog, pages, lookups).checkpoint()
    stored = {r["id"] for r in catalog.select("id").collect()}
    first = {}
    for page in pages.select("fetched_at", "term", "offset", "tracks.items").collect():
        for position, track in enumerate(page["items"] or []):
            if track["id"] is not None and track["id"] not in stored:
                hit = (page["fetched_at"], page["term"], page["offset"], position), track["popularity"]
                first[track["id"]] = min(first.get(track["id"], hit), hit, key=lambda h: h[0])
    new = grown.where("is_new").collect()
    assert first and len(new) == len(first)
    assert {r["id"]: r["popularity"] for r in new} == {i: p for i, (_, p) in first.items()}
    looked_up = {r["id"] for r in lookups.select("id").collect()}
    assert all((r["audio_features"] is not None) == (r["id"] in looked_up) for r in new)
    assert grown.where("NOT is_new").drop("is_new").exceptAll(catalog).isEmpty()
    assert grow_catalog(grown.drop("is_new"), pages, lookups).where("is_new").isEmpty()


def test_index_covers_old_and_new_tracks(spark):
    base = data_dir("sf0.01")
    rows = refresh_recommender(spark, base).collect()
    ids = {r["track_id"] for r in rows}
    assert len(ids) == len(rows)
    assert ids >= {r[0] for r in feature_table(read_catalog(spark, base)).select("track_id").collect()}
    centres = {r["prediction"]: r["centroid"] for r in rows}
    for r in rows:
        away = [sum((a - b) ** 2 for a, b in zip(r["standardized"], centres[p])) for p in sorted(centres)]
        assert away.index(min(away)) == r["prediction"]


def test_recommenders_answer_from_the_rolled_out_model(spark, tmp_path):
    base, releases = data_dir("sf0.01"), f"{tmp_path}/releases"
    assert latest_release(spark, releases) is None
    rows = {r["current"]: r for r in roll_out_model(spark, base, releases).collect()}
    model, index = model_in_service(spark, releases)
    assert model.version == rows[True]["version"] != rows[False]["version"] == load_model(spark, base)[0].version
    assert rows[True]["tracks"] == index.count() > rows[False]["tracks"]
    assert rows[True]["scales"] == model.scales and rows[True]["centres"] == model.centres
    nearest = [min(sum((a - b) ** 2 for a, b in zip(r[0], c)) for c in model.centres) for r in index.select("standardized").collect()]
    assert abs(sum(nearest) - rows[True]["inertia"]) < 1e-6 * sum(nearest)

    found = similar_tracks_from_history(spark, base, releases=releases).collect()
    tracks = index.select("name", "prediction").distinct().collect()
    assert found and {(r["name"], r["cluster"]) for r in found} <= {tuple(r) for r in tracks}

    # A further release of the same model gets the next number.
    roll_out_model(spark, base, releases)
    assert latest_release(spark, releases) == (3, model.version)
