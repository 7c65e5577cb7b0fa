WITH {{views}},
runs AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 01:00:00', TIMESTAMP '2026-03-16 00:00:00', INTERVAL 1 HOUR)) AS end_hour)
SELECT r.end_hour - INTERVAL 6 HOUR AS start_hour, r.end_hour, p.domain, count(*) AS created_pages
FROM runs r JOIN page_time_v p
  ON p.rev_timestamp >= r.end_hour - INTERVAL 6 HOUR AND p.rev_timestamp < r.end_hour
WHERE p.user_is_bot
GROUP BY ALL
