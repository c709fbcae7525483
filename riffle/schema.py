"""Column names and types shared by every job."""

from pyspark.sql import types as T

# The nine audio features of the model, in model order.
FEATURES = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
]

# The six features drawn on the listener dashboard's radar chart, in axis order.
RADAR_FIELDS = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
]

# Kafka-shaped envelope shared by every message topic.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Flat play event as the dashboard client publishes it.
PLAY_FIELDS_TEXT = ["track_id", "track_name", "artist_name", "artist", "album_image", "played_at"]
PLAY_FIELDS_NUMBER = ["danceability", "energy", "loudness", "mode", "speechiness",
                      "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
PLAY_FIELDS_INTEGER = ["user_id", "play_id"]

TIMING = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("index", T.DoubleType()),
        T.StructField("time", T.DoubleType()),
    ]
)

ARTIST = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
IMAGE = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType())]
)
ALBUM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("images", T.ArrayType(IMAGE)),
    ]
)
AUDIO_FEATURES = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [
        T.StructField("mode", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("time_signature", T.IntegerType()),
    ]
)
# A track document as the music API returns it.
TRACK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("artists", T.ArrayType(ARTIST)),
        T.StructField("album", ALBUM),
    ]
)
# A crawled track message: the document plus its audio features.
TRACK_MESSAGE = T.StructType([*TRACK.fields, T.StructField("type", T.StringType()),
                              T.StructField("audio_features", AUDIO_FEATURES)])
