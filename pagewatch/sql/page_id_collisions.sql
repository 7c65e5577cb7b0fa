WITH {{views}}
SELECT page_id, count(*) AS domain_count, list_sort(list(domain)) AS domains
FROM domain_v GROUP BY page_id HAVING count(*) >= 2
