"""The playlist message stream: subscribing, decoding and validating.

A message's value is a JSON object holding a playlist and its event time
(`timestamp`, epoch seconds). Decoding uses `from_json` with a declared schema,
so a field of the wrong type becomes NULL while the others are kept, and a value
that is not JSON gives an all-NULL row. Validation parses the value once more as
a VARIANT to tell missing, null and wrongly typed fields apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.functions.columns import collaborative_flag
from mixtape.schema import MESSAGE_BODY, MESSAGE_TABLE, PLAYLIST_COLUMNS

DECODED_COLUMNS = ["msg_offset", "timestamp"] + PLAYLIST_COLUMNS

# Epoch seconds of the years 1 to 9999, which are what a TIMESTAMP is documented to hold.
EARLIEST, LATEST = -62_135_596_800, 253_402_300_799


def read_message_stream(spark: SparkSession, fmt: str, options: dict | None = None, path: str | None = None) -> DataFrame:
    """Subscribe to the playlist messages.

    With `fmt="kafka"` pass `kafka.bootstrap.servers` and `subscribe` in
    `options`; no start offset or rate limit is set unless given. File formats
    (`parquet`, `json`, `text`) read an archived message table from `path`.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(MESSAGE_TABLE)
    frame = reader.load(path) if path is not None else reader.load()
    if fmt == "kafka":
        frame = frame.select(
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").cast("string").alias("value"),
        )
    return frame


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """The archived message table (msg_offset, broker_time, value) as a batch."""
    return spark.read.schema(MESSAGE_TABLE).parquet(path)


def decode_messages(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Typed playlist rows with event time, one per message (batch or stream).

    `pid` is the text of the JSON pid, number or string. `collaborative` accepts
    JSON booleans and true/false text in any case. `timestamp` comes from epoch
    seconds and is NULL outside the years 1 to 9999. A value that is not a JSON object
    gives NULL playlist fields.
    """
    body = F.from_json(F.col(value_col).cast("string"), MESSAGE_BODY)
    parsed = messages.withColumn("_v", one_object(F.col(value_col))).withColumn("_m", F.when(F.col("_v").isNotNull(), body))
    cols = [F.col(k) for k in keep]
    seconds = F.col("_m.timestamp")
    cols.append(F.timestamp_seconds(F.when(seconds.between(EARLIEST, LATEST), seconds)).alias("timestamp"))
    return parsed.select(*cols, *playlist_fields("_m", "_v"))


def table_glob(tables_dir: str, name: str) -> str:
    """Path pattern for a stream over `<name>.parquet`.

    A file stream source needs a folder or a glob; the one-character class
    matches the table whether it is stored as a single file or as a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived messages of a folder of tables, as a stream."""
    return read_message_stream(spark, "parquet", path=table_glob(tables_dir, "playlist_messages"))


def decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived messages of a folder of tables, decoded, as a stream."""
    return decode_messages(message_stream(spark, tables_dir))


def one_object(value: Column) -> Column:
    """The value as a VARIANT if its text is exactly one JSON object, else NULL.

    The parser ignores text after the first JSON value, so the text is parsed as the only
    element of an array.
    """
    array = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")))
    first, second = (F.try_variant_get(array, f"$[{i}]", "variant") for i in (0, 1))
    return F.when(second.isNull() & F.schema_of_variant(first).startswith("OBJECT"), first)


def playlist_fields(parsed: str, variant: str) -> list[Column]:
    """The playlist columns of a struct, with text fields NULL where the JSON had another type.

    `pid` may be a number as well, and `collaborative` a boolean.
    """
    also = {"pid": is_number_type, "collaborative": lambda kind: kind == "BOOLEAN"}
    cols = []
    for c in PLAYLIST_COLUMNS:
        field = F.col(f"{parsed}.{c}")
        if c in ("pid", "name", "description", "collaborative"):
            kind = _member_type(f"$.{c}", variant)
            fits = kind == "STRING"
            field = F.when(fits | also[c](kind) if c in also else fits, field)
        cols.append(collaborative_flag(field).alias(c) if c == "collaborative" else field.alias(c))
    return cols


def _member_type(path: str, variant: str = "_v") -> Column:
    """VARIANT type name of one member of a parsed value."""
    return F.schema_of_variant(F.try_variant_get(F.col(variant), path, "variant"))


def json_checks(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add validation flags for each message value.

    `is_object`: the value is one JSON object. `pid_type` and `timestamp_type`:
    the VARIANT type name of those members (NULL when absent, VOID when null).
    """
    with_variant = df.withColumn("_v", one_object(F.col(value_col)))
    is_object = F.col("_v").isNotNull()
    # A number written with a fraction, such as 1772323200.0, is typed like an integer but decodes to NULL,
    # and so does one that no year can have.
    kind = _member_type("$.timestamp")
    decoded = F.from_json(F.col(value_col).cast("string"), "timestamp BIGINT")["timestamp"]
    usable = F.coalesce(decoded.between(EARLIEST, LATEST), F.lit(False))
    timestamp_type = F.when(is_integer_type(kind) & ~usable, F.lit("DOUBLE")).otherwise(kind)
    return with_variant.select(
        "*",
        is_object.alias("is_object"),
        F.when(is_object, _member_type("$.pid")).alias("pid_type"),
        F.when(is_object, timestamp_type).alias("timestamp_type"),
    ).drop("_v")


def is_number_type(type_name: Column) -> Column:
    """True for the VARIANT type names of JSON numbers."""
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def is_integer_type(type_name: Column) -> Column:
    """True for the VARIANT type names of JSON integers."""
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | type_name.rlike(r"^DECIMAL\(\d+,0\)$")
