"""Readers, decoders and writers for playlist data."""

from mixtape.sources.messages import decode_messages, json_checks, read_message_stream, read_message_table
from mixtape.sources.playlists import (
    load_playlist_table,
    read_json_documents,
    read_playlists,
    read_playlists_inferred,
    read_table,
    type_playlists,
)
from mixtape.sources.sinks import (
    archive_messages,
    encode_messages,
    publish_playlists,
    write_result,
    write_stream_append,
    write_stream_complete,
)

__all__ = [
    "archive_messages",
    "decode_messages",
    "encode_messages",
    "json_checks",
    "load_playlist_table",
    "publish_playlists",
    "read_json_documents",
    "read_message_stream",
    "read_message_table",
    "read_playlists",
    "read_playlists_inferred",
    "read_table",
    "type_playlists",
    "write_result",
    "write_stream_append",
    "write_stream_complete",
]
