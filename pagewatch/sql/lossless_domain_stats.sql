WITH {{views}}
SELECT TIMESTAMP '2026-03-10 11:00:00' AS start_hour, TIMESTAMP '2026-03-10 12:00:00' AS end_hour,
       domain, count(*) AS created_pages
FROM latest_page_v
WHERE rev_timestamp >= TIMESTAMP '2026-03-10 11:00:00' AND rev_timestamp < TIMESTAMP '2026-03-10 12:00:00'
GROUP BY domain
