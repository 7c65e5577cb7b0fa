WITH {{views}} SELECT domain, count(*) AS page_count FROM domain_v GROUP BY domain
