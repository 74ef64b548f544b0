"""Column expressions shared by the operators: all built-in Spark functions."""

from mixtape.functions.columns import (
    collaborative_flag,
    duration_band,
    playlist_index,
    release_year,
    uri_id,
)
from mixtape.functions.ranking import top_k

__all__ = [
    "collaborative_flag",
    "duration_band",
    "playlist_index",
    "release_year",
    "top_k",
    "uri_id",
]
