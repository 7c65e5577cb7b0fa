WITH {{views}}
SELECT date_trunc('hour', rev_timestamp) AS hour, domain, count(*) AS pages,
       count(*) FILTER (WHERE user_is_bot = true) AS bot_pages, count(*) FILTER (WHERE user_is_bot IS NULL) AS unknown_flag
FROM page_time_v GROUP BY ALL
