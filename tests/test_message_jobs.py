import pytest


def test_dirty_payloads(spark):
    from riffle.operators.messages import field_types, quality

    # Made-up payloads covering each class and kind.
    bodies = [
        None, b"", b"{x", b"null", b"[1, 2]", b"{}", b'{"track_id": 5}', b'{"track_id": "a", "energy": NaN}',
        b'{"track_id": "b", "energy": "0.5", "n": true, "o": {"p": 1}, "q": [1], "r": 1.5, "s": 2}',
        b'{"track_id": "c", "r": 2, "s": null}', b"\xff\xfe{}",
    ]
    df = spark.createDataFrame([("latest_tracks", 0, i, b) for i, b in enumerate(bodies)],
                               "topic string, partition int, offset bigint, value binary")
    q = quality(df).first().asDict()
    assert q == dict(topic="latest_tracks", messages=11, empty=2, unparseable=4, incomplete=2, valid=3)
    types = {r["field"]: (r["type"], r["present"]) for r in field_types(df).collect()}
    assert types["energy"] == ("string", 2)
    assert types["n"] == ("boolean", 1) and types["o"] == ("struct", 1) and types["q"] == ("array", 1)
    assert types["r"] == ("double", 2) and types["s"] == ("bigint", 1) and types["track_id"] == ("string", 4)


def test_last_of_repeated_names_counts(spark):
    from riffle.operators.messages import field_types, quality

    # A made-up payload that repeats two names.
    body = b'{"track_id": 1, "a": "x", "track_id": "t", "a": {"b": 1, "b": 2}}'
    df = spark.createDataFrame([("latest_tracks", 0, 0, body)], "topic string, partition int, offset bigint, value binary")
    assert quality(df).first()["valid"] == 1
    got = {r["field"]: (r["type"], r["present"]) for r in field_types(df).collect()}
    assert got == {"track_id": ("string", 1), "a": ("struct", 1)}


def paths_of(value, path=None):
    """(path, value) of everything inside a parsed document."""
    inside = []
    if isinstance(value, dict):
        inside = [(k if path is None else f"{path}.{k}", v) for k, v in value.items()]
    elif isinstance(value, list):
        inside = [(f"{path}[]", v) for v in value]
    return [found for p, v in inside for found in [(p, v), *paths_of(v, p)]]
