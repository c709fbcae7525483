import pytest

from riffle.plans import catalog
from tests.compare import check
from tests.conftest import data_dir

JOBS = [
    ("latest_track_features", catalog.LATEST_TRACK_FEATURES_SQL),
    ("catalog_feature_quality", catalog.CATALOG_FEATURE_QUALITY_SQL),
    ("catalog_feature_table", catalog.CATALOG_FEATURE_TABLE_SQL),
    ("standardize_features", catalog.STANDARDIZE_FEATURES_SQL),
    ("catalog_display_fields", catalog.CATALOG_DISPLAY_FIELDS_SQL),
    ("assign_nearest_centroid", catalog.ASSIGN_NEAREST_CENTROID_SQL),
    ("inertia_for_centroids", catalog.INERTIA_FOR_CENTROIDS_SQL),
    ("cluster_preview", catalog.CLUSTER_PREVIEW_SQL),
    ("silhouette_for_labels", catalog.SILHOUETTE_FOR_LABELS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    check(getattr(catalog, name)(spark, base), base, sql)


def test_silhouette_matches_pairwise_definition(spark):
    import numpy as np

    base = data_dir("sf0.001")
    labelled = catalog._labelled(spark, base).select("prediction", *[f"s{i}" for i in range(9)]).collect()
    labels = np.array([r[0] for r in labelled])
    x = np.array([[r[i + 1] for i in range(9)] for r in labelled])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == j].mean() for j in set(labels) if j != labels[i])
        s.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    got = catalog.silhouette_for_labels(spark, base).first()
    assert got["tracks"] == len(x)
    assert got["clusters"] == len(set(labels))
    assert got["silhouette"] == pytest.approx(float(np.mean(s)), abs=1e-9)
