WITH {{sse}}
SELECT min(frame_id) AS first_frame_id, max(frame_id) AS last_frame_id, count(*) AS copies,
       count(DISTINCT connection_id) AS connections
FROM sse GROUP BY value HAVING count(*) >= 2
