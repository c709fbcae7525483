"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from riffle.schema import FEATURES

_F = FEATURES


def _finite_all(prefix: str) -> str:
    return " AND ".join(f"isfinite({prefix}{f})" for f in _F)


# First stored document per track id, and the index of tracks with usable features.
INDEX_CTE = f"""
first_doc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY stored_at, doc_id) AS rn
    FROM track_catalog) WHERE rn = 1
),
idx AS (
  SELECT id AS track_id, name,
         list_transform(artists, lambda a: a.name) AS artists,
         {", ".join(f"audio_features.{f} AS {f}" for f in _F)}
  FROM first_doc
  WHERE audio_features IS NOT NULL AND {_finite_all("audio_features.")}
)"""

# Sample standard deviations (0 when zero or undefined) and scaled vectors s1..s9.
SCALED_CTE = INDEX_CTE + f""",
scales AS (
  SELECT {", ".join(f"coalesce(stddev_samp({f}), 0.0) AS sd_{f}" for f in _F)} FROM idx
),
scaled AS (
  SELECT idx.*, {", ".join(f"CASE WHEN sd_{f} = 0 OR isnan(sd_{f}) THEN 0.0 ELSE {f} / sd_{f} END AS s{i + 1}" for i, f in enumerate(_F))}
  FROM idx, scales
)"""


def sqdist(a: str, b: str) -> str:
    """Squared distance between s1..s9 of two relations, summed left to right."""
    return " + ".join(f"({a}.s{i} - {b}.s{i}) * ({a}.s{i} - {b}.s{i})" for i in range(1, 10))


# Stand-in centres: the five index tracks with the smallest track_id, labels by nearest.
LABELLED_CTE = SCALED_CTE + f""",
centres AS (
  SELECT row_number() OVER (ORDER BY track_id) - 1 AS c, * FROM (SELECT * FROM scaled ORDER BY track_id LIMIT 5)
),
dists AS (
  SELECT x.track_id, x.name, c.c, {sqdist("x", "c")} AS dsq FROM scaled x, centres c
),
labelled AS (
  SELECT track_id, name, c AS label, dsq FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY dsq, c) AS rn FROM dists) WHERE rn = 1
)"""

VALID_PLAYS_WHERE = "track_id IS NOT NULL AND " + " AND ".join(f"isfinite({f})" for f in _F)
