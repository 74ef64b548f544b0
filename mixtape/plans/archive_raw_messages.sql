-- Every raw message value once.
SELECT value
FROM playlist_messages
