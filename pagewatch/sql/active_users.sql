WITH {{views}}
SELECT user_id, user_text, count(page_id) AS created_pages_count
FROM user_time_v
WHERE rev_timestamp >= TIMESTAMP '2026-03-10 05:00:00' AND rev_timestamp <= TIMESTAMP '2026-03-10 11:00:00'
GROUP BY user_id, user_text
