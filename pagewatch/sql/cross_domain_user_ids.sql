WITH {{views}},
per_domain AS (SELECT user_id, domain, count(*) AS n FROM flat
               WHERE user_id IS NOT NULL AND domain IS NOT NULL GROUP BY user_id, domain)
SELECT user_id, count(*) AS domain_count, sum(n)::BIGINT AS events,
       (list(domain ORDER BY n DESC, domain ASC))[1] AS top_domain
FROM per_domain GROUP BY user_id HAVING count(*) >= 2
