WITH {{views}}
SELECT user_id, user_text, CASE WHEN page_id IS NULL THEN 0 ELSE 1 END::BIGINT AS created_pages_count
FROM user_time_v
WHERE rev_timestamp >= TIMESTAMP '2026-03-10 05:00:00' AND rev_timestamp <= TIMESTAMP '2026-03-10 11:00:00'
