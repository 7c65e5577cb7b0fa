WITH {{views}},
pages AS (SELECT user_id, count(DISTINCT (domain, page_id)) AS pages FROM flat
          WHERE user_id IS NOT NULL AND user_text IS NOT NULL AND rev_timestamp IS NOT NULL
            AND domain IS NOT NULL AND page_id IS NOT NULL GROUP BY user_id),
kept AS (SELECT user_id, count(*) AS kept FROM user_time_v GROUP BY user_id)
SELECT p.user_id, p.pages, coalesce(k.kept, 0) AS kept, p.pages - coalesce(k.kept, 0) AS lost
FROM pages p LEFT JOIN kept k USING (user_id)
WHERE p.pages > coalesce(k.kept, 0)
