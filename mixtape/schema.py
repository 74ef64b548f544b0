"""Declared schemas of the playlist data model.

Every field is nullable. `collaborative` is read as text and converted to a
boolean by the loaders, because the raw data carries it as "true"/"false" text
as well as JSON booleans.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One entry of a playlist's ordered track list.
TRACK = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("artist_name", StringType()),
        StructField("track_uri", StringType()),
        StructField("artist_uri", StringType()),
        StructField("track_name", StringType()),
        StructField("album_uri", StringType()),
        StructField("duration_ms", LongType()),
        StructField("album_name", StringType()),
    ]
)

TRACKS = ArrayType(TRACK)

PLAYLIST_HEADER_FIELDS = [
    StructField("pid", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("collaborative", StringType()),
    StructField("modified_at", LongType()),
    StructField("num_tracks", LongType()),
    StructField("num_albums", LongType()),
    StructField("num_artists", LongType()),
    StructField("num_followers", LongType()),
    StructField("num_edits", LongType()),
    StructField("duration_ms", LongType()),
]

# A playlist as stored: header fields plus the nested track list.
PLAYLIST_RAW = StructType(PLAYLIST_HEADER_FIELDS + [StructField("tracks", TRACKS)])

PLAYLIST_COLUMNS = [f.name for f in PLAYLIST_RAW.fields]

# A stream message body: a playlist plus its event time in epoch seconds.
MESSAGE_BODY = StructType(PLAYLIST_RAW.fields + [StructField("timestamp", LongType())])

# A slice file: one JSON document holding a list of playlists.
SLICE_DOCUMENT = StructType([StructField("playlists", ArrayType(PLAYLIST_RAW))])

# Archived messages as the topic delivers them.
MESSAGE_TABLE = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("value", StringType()),
    ]
)

API_TRACK = StructType(
    [
        StructField("uri", StringType()),
        StructField("name", StringType()),
        StructField("duration_ms", LongType()),
        StructField(
            "artists",
            ArrayType(StructType([StructField("name", StringType()), StructField("uri", StringType())])),
        ),
        StructField("album", StructType([StructField("name", StringType()), StructField("uri", StringType())])),
    ]
)

# A playlist payload as landed from the web API.
API_PAYLOAD = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("collaborative", BooleanType()),
        StructField("followers", StructType([StructField("total", LongType())])),
        StructField(
            "tracks",
            StructType(
                [
                    StructField("total", LongType()),
                    StructField("items", ArrayType(StructType([StructField("track", API_TRACK)]))),
                ]
            ),
        ),
        StructField("fetched_at", TimestampType()),
    ]
)

ARTIST_META = StructType(
    [
        StructField("artist_uri", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("popularity", IntegerType()),
        StructField("followers", LongType()),
    ]
)

TRACK_META = StructType(
    [
        StructField("track_uri", StringType()),
        StructField("popularity", IntegerType()),
        StructField("explicit", BooleanType()),
        StructField("release_date", StringType()),
    ]
)

SEEN_IDS = StructType([StructField("pid", StringType())])
