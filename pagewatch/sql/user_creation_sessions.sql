WITH {{views}},
rows AS (SELECT user_id, rev_timestamp, domain FROM latest_page_v WHERE user_id IS NOT NULL AND rev_timestamp IS NOT NULL),
instants AS (SELECT DISTINCT user_id, rev_timestamp FROM rows),
flagged AS (SELECT user_id, rev_timestamp,
                   CASE WHEN lag(rev_timestamp) OVER w IS NULL
                          OR rev_timestamp - lag(rev_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
            FROM instants WINDOW w AS (PARTITION BY user_id ORDER BY rev_timestamp)),
numbered AS (SELECT user_id, rev_timestamp, sum(starts) OVER (PARTITION BY user_id ORDER BY rev_timestamp) AS session_no FROM flagged)
SELECT r.user_id, min(r.rev_timestamp) AS session_start, max(r.rev_timestamp) AS session_end,
       count(*) AS pages, count(DISTINCT r.domain) AS domains
FROM rows r JOIN numbered n USING (user_id, rev_timestamp)
GROUP BY r.user_id, n.session_no
