WITH latest AS (
  SELECT meta.domain AS domain, page_id, page_namespace, page_is_redirect FROM page_creations
  WHERE meta.domain IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta.domain, page_id ORDER BY seq DESC) = 1)
SELECT domain, count(*) AS pages,
       count(*) FILTER (WHERE page_namespace = 0 AND page_is_redirect = false) AS articles,
       count(*) FILTER (WHERE page_is_redirect = true) AS redirects,
       count(*) FILTER (WHERE page_namespace IS NOT NULL AND page_namespace <> 0) AS other_namespaces
FROM latest GROUP BY domain
