"""Plain-Python versions of message rules, to check the Spark jobs against."""

from __future__ import annotations

import json
import math

FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo"]


def parse_object(value: bytes | None):
    """('empty'|'unparseable'|'object', obj)."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "unparseable", None
    if not isinstance(obj, dict):
        return "unparseable", None
    return "object", obj


def kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer" if -(2**63) <= x < 2**63 else "number"
    if isinstance(x, float):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    return "array"


def is_number(x):
    return kind(x) in ("integer", "number")


def complete(topic, obj):
    if topic == "tracks":
        return isinstance(obj.get("id"), str) and len(obj["id"]) > 0
    if topic == "latest_tracks":
        return isinstance(obj.get("track_id"), str)
    if topic == "recommendations":
        return (isinstance(obj.get("name"), str) and kind(obj.get("distance")) == "integer"
                and isinstance(obj.get("key"), str))
    if topic == "characteristic":
        return any(is_number(obj.get(f)) for f in FEATURES)
    return True


def quality(rows):
    out = {}
    for topic, value in rows:
        c = out.setdefault(topic, dict(messages=0, empty=0, unparseable=0, incomplete=0, valid=0))
        c["messages"] += 1
        state, obj = parse_object(value)
        if state != "object":
            c[state] += 1
        elif not complete(topic, obj):
            c["incomplete"] += 1
        else:
            c["valid"] += 1
    return out


def field_types(rows):
    seen = {}
    for topic, value in rows:
        state, obj = parse_object(value)
        if state != "object":
            continue
        for k, x in obj.items():
            e = seen.setdefault((topic, k), [0, set()])
            if x is not None:
                e[0] += 1
                e[1].add(kind(x))
    out = {}
    for key, (present, kinds) in seen.items():
        if not kinds:
            t = "null"
        elif kinds == {"integer"}:
            t = "bigint"
        elif kinds <= {"integer", "number"}:
            t = "double"
        elif kinds == {"boolean"}:
            t = "boolean"
        elif kinds == {"object"}:
            t = "struct"
        elif kinds == {"array"}:
            t = "array"
        else:
            t = "string"
        out[key] = (t, present)
    return out


def finite_number(x):
    return is_number(x) and not (isinstance(x, float) and not math.isfinite(x))


def feed_entries(rows):
    """rows: (timestamp, partition, offset, value) -> valid entries sorted by arrival."""
    out = []
    for ts, part, off, value in rows:
        state, obj = parse_object(value)
        if state != "object":
            continue
        if not (isinstance(obj.get("name"), str) and kind(obj.get("distance")) == "integer"
                and isinstance(obj.get("key"), str)):
            continue
        user = obj.get("user_id") if kind(obj.get("user_id")) == "integer" else None
        out.append(dict(user_id=user, ts=ts, order=(ts, part, off), key=obj["key"], name=obj["name"],
                        distance=obj["distance"]))
    return sorted(out, key=lambda e: e["order"])


def feed_sessions(entries, gap_seconds=600):
    """Per entry: (user_id, session_start, session_end, key, seed_seq, entry_seq, name, distance)."""
    by_user = {}
    for e in entries:
        by_user.setdefault(e["user_id"], []).append(e)
    out = []
    for user, es in by_user.items():
        sessions, cur = [], []
        for e in es:
            if cur and (e["ts"] - cur[-1]["ts"]).total_seconds() > gap_seconds:
                sessions.append(cur)
                cur = []
            cur.append(e)
        if cur:
            sessions.append(cur)
        for s in sessions:
            seeds, counts = {}, {}
            for e in s:
                seeds.setdefault(e["key"], len(seeds) + 1)
                counts[e["key"]] = counts.get(e["key"], 0) + 1
                out.append(dict(user_id=user, session_start=s[0]["ts"], session_end=s[-1]["ts"], key=e["key"],
                                seed_seq=seeds[e["key"]], entry_seq=counts[e["key"]], name=e["name"],
                                distance=e["distance"], seeds=None))
            for r in out[-len(s):]:
                r["seeds"] = len(seeds)
    return out


def live_feed(rows, gap_seconds=600):
    now = max(r[0] for r in rows)
    sessions = feed_sessions(feed_entries(rows), gap_seconds)
    last = {}
    for r in sessions:
        u = r["user_id"]
        last[u] = max(last.get(u, r["session_end"]), r["session_end"])
    newest = {}
    for r in sessions:
        u = r["user_id"]
        newest[u] = max(newest.get(u, r["session_start"]), r["session_start"])
    return [r for r in sessions
            if (now - last[r["user_id"]]).total_seconds() <= gap_seconds and r["session_start"] == newest[r["user_id"]]]


def radar(rows, fields, gap_seconds=600):
    now = max(r[0] for r in rows)
    state, seen = {}, {}
    for ts, part, off, value in sorted(rows, key=lambda r: r[:3]):
        st, obj = parse_object(value)
        if st != "object":
            continue
        user = obj.get("user_id") if kind(obj.get("user_id")) == "integer" else None
        seen[user] = ts
        for f in FEATURES:
            if is_number(obj.get(f)):
                state[(user, f)] = float(obj[f])
    out = {}
    for user, last in seen.items():
        live = (now - last).total_seconds() <= gap_seconds
        for i, f in enumerate(fields):
            v = state.get((user, f))
            out[(user, i + 1)] = (f, v if live and v is not None else 0.0)
    return out
