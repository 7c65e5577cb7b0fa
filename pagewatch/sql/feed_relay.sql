WITH {{sse}} SELECT frame_id, NULL::BLOB AS key, encode(value) AS value FROM sse
