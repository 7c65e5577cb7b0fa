WITH {{views}}
SELECT date_trunc('hour', rev_timestamp) AS start_hour,
       date_trunc('hour', rev_timestamp) + INTERVAL 1 HOUR AS end_hour,
       domain, count(*) AS created_pages
FROM page_time_v
WHERE rev_timestamp >= TIMESTAMP '2026-03-02 00:00:00' AND rev_timestamp < TIMESTAMP '2026-03-16 00:00:00'
GROUP BY ALL
