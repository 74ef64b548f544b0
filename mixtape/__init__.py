"""Playlist analytics on Spark.

Batch rankings, streaming trend counts and window statistics, preparation of raw
playlist data (slice files, stream messages, web-API payloads) and catalogue
analytics, all written as DataFrame functions over built-in Spark expressions.
"""

__version__ = "0.1.0"
