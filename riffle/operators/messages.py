"""Message topics: decoding, validation classes and schema-on-read inference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.functions import json as J
from riffle.schema import FEATURES

# What each topic's consumer needs from a message, by topic name.
TRACKS, PLAYS, RECOMMENDATIONS, PROFILES = "tracks", "latest_tracks", "recommendations", "characteristic"


def spread(df: DataFrame) -> DataFrame:
    """Spread a small batch input over the session's cores before costly per-row parsing.

    Only a batch input with fewer partitions than the default parallelism is
    repartitioned (a small shuffle); large inputs and streams are left as
    they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decoded(messages: DataFrame, fields: T.StructType | None = None) -> DataFrame:
    """Envelope columns plus ``_text`` (payload), ``_v`` (variant), ``_obj`` (is a JSON object)
    and, given ``fields``, ``_p``: the payload read with that schema.  Each is computed once per row.

    Of a field name repeated within an object, the last value counts. Spark only accepts such
    objects by a session setting, which this turns on.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = spread(messages).withColumn("_text", J.body_text(F.col("value")))
    once = [J.parse_variant(F.col("_text")).alias("_v")]
    if fields is not None:
        once.append(F.from_json(F.col("_text"), fields).alias("_p"))
    d = J.evaluate_once(d, once)
    empty = J.is_empty(F.col("value"))
    return d.withColumn("_empty", empty).withColumn("_obj", ~empty & J.is_object(F.col("_text"), F.col("_v")))


CONSUMER_FIELDS = J.field_schema(strings=["id", "track_id", "name", "key"], numbers=FEATURES, integers=["distance"])


def complete(topic: Column, v: Column, p: Column) -> Column:
    """Whether an object carries what its topic's consumer needs (``p``: payload read with CONSUMER_FIELDS)."""

    def is_string(f: str) -> Column:
        return J.field_kind(v, f) == J.KIND_STRING

    numbers = J.typed_fields(p, v, numbers=FEATURES)
    tracks = is_string("id") & (F.length(p["id"]) > 0)
    plays = is_string("track_id")
    recs = is_string("name") & p["distance"].isNotNull() & is_string("key")
    profile = None
    for c in numbers:
        profile = c.isNotNull() if profile is None else profile | c.isNotNull()
    return (
        F.when(topic == TRACKS, tracks)
        .when(topic == PLAYS, plays)
        .when(topic == RECOMMENDATIONS, recs)
        .when(topic == PROFILES, profile)
        .otherwise(F.lit(True))
    )


def quality(messages: DataFrame) -> DataFrame:
    """Per topic: all, empty, unparseable, incomplete and valid message counts."""
    d = decoded(messages, CONSUMER_FIELDS)
    ok = F.coalesce(complete(F.col("topic"), F.col("_v"), F.col("_p")), F.lit(False))
    cls = (
        F.when(F.col("_empty"), "empty")
        .when(~F.col("_obj"), "unparseable")
        .when(~ok, "incomplete")
        .otherwise("valid")
    )
    d = d.select("topic", cls.alias("_c"))
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col("_c") == c, 1)).alias(c) for c in ["empty", "unparseable", "incomplete", "valid"]],
    )


def common_type(kinds: Column) -> Column:
    """The type that holds values of all the given JSON kinds (an array without the null kind)."""
    one = F.size(kinds) == 1

    def has(k: str) -> Column:
        return F.array_contains(kinds, k)

    numeric_only = F.size(F.array_except(kinds, F.array(F.lit(J.KIND_INTEGER), F.lit(J.KIND_NUMBER)))) == 0
    return (
        F.when(F.size(kinds) == 0, "null")
        .when(one & has(J.KIND_INTEGER), "bigint")
        .when(numeric_only, "double")
        .when(one & has(J.KIND_BOOLEAN), "boolean")
        .when(one & has(J.KIND_OBJECT), "struct")
        .when(one & has(J.KIND_ARRAY), "array")
        .otherwise("string")
    )


def field_types(messages: DataFrame) -> DataFrame:
    """Top-level fields of the JSON objects per topic, with an inferred type and presence count."""
    d = decoded(messages).where(F.col("_obj"))
    fields = d.select("topic", F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "_val"))
    fields = fields.select("topic", "field", J.value_kind(F.col("_val")).alias("_k"))
    per = fields.groupBy("topic", "field").agg(
        F.count(F.when(F.col("_k") != J.KIND_NULL, 1)).alias("present"),
        F.collect_set(F.when(F.col("_k") != J.KIND_NULL, F.col("_k"))).alias("_kinds"),
    )
    return per.select("topic", "field", common_type(F.col("_kinds")).alias("type"), "present")


def nested_types(messages: DataFrame, deepest: int = 100) -> DataFrame:
    """Every path in the JSON objects, with the type that holds its values and the messages that have one.

    A path joins field names by '.' and marks the elements of an array by '[]'. The
    documents are walked level by level. A message's paths are made distinct within
    its row, so only counts per path are shuffled.
    """
    workspace.shared_root(messages.sparkSession)
    held = F.struct(F.lit(None).cast("string").alias("path"), F.col("_v").alias("value"))
    level = decoded(messages).where(F.col("_obj")).select(F.array(held).alias("held"))
    found = []

    def children(h: Column) -> Column:
        kind = J.value_kind(h["value"])
        fields = F.map_entries(F.when(kind == J.KIND_OBJECT, h["value"]).try_cast("map<string,variant>"))
        prefix = F.coalesce(F.concat(h["path"], F.lit(".")), F.lit(""))
        named = F.transform(fields, lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
        items = F.when(kind == J.KIND_ARRAY, h["value"]).try_cast("array<variant>")
        listed = F.transform(items, lambda v: F.struct(F.concat(h["path"], F.lit("[]")).alias("path"), v.alias("value")))
        return F.coalesce(named, listed, F.array().cast("array<struct<path:string,value:variant>>"))

    for _ in range(deepest):
        level = level.select(F.flatten(F.transform("held", children)).alias("held")).where(F.size("held") > 0).checkpoint()
        if level.isEmpty():
            break
        kinds = F.transform("held", lambda h: F.struct(h["path"].alias("path"), F.coalesce(J.value_kind(h["value"]), F.lit(J.KIND_NULL)).alias("kind")))
        found.append(level.select(F.array_distinct(kinds).alias("kinds")))
    if not found:
        return messages.sparkSession.createDataFrame([], "path string, type string, present bigint")
    rows = reduce(DataFrame.unionByName, found)
    # A message counts once for a path, at the first of the kinds that it has there.
    valued = F.filter("kinds", lambda k: k["kind"] != J.KIND_NULL)
    first = F.transform(valued, lambda k, i: F.struct(k["path"].alias("path"), k["kind"].alias("kind"),
                                                      (F.array_position(valued["path"], k["path"]) == i + 1).alias("counts")))
    nulls = F.transform(F.filter("kinds", lambda k: k["kind"] == J.KIND_NULL),
                        lambda k: F.struct(k["path"].alias("path"), F.lit(None).cast("string").alias("kind"), F.lit(False).alias("counts")))
    per = rows.select(F.inline(F.concat(first, nulls))).groupBy("path").agg(
        F.count_if("counts").alias("present"), F.collect_set("kind").alias("kinds")
    )
    return per.select("path", common_type(F.col("kinds")).alias("type"), "present")


def schema_of_paths(types: dict[str, str], path: str = "") -> T.DataType:
    """The Spark type of ``path`` (by default of whole documents), given the types of all paths.

    Values of mixed kinds and objects that are always empty are read as their JSON text.
    """
    kind = types[path] if path else "struct"
    if kind == "array":
        return T.ArrayType(schema_of_paths(types, f"{path}[]") if f"{path}[]" in types else T.StringType())
    if kind == "struct":
        prefix = f"{path}." if path else ""
        names = [p[len(prefix):] for p in types if p.startswith(prefix) and p != path]
        fields = [T.StructField(n, schema_of_paths(types, prefix + n)) for n in sorted(names) if "." not in n and "[]" not in n]
        return T.StructType(fields) if fields or not path else T.StringType()
    return {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}.get(kind, T.StringType())
