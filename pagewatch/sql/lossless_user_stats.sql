WITH {{views}},
win AS (SELECT * FROM latest_page_v
        WHERE user_id IS NOT NULL
          AND rev_timestamp >= TIMESTAMP '2026-03-10 06:00:00' AND rev_timestamp < TIMESTAMP '2026-03-10 12:00:00'),
per_user AS (
  SELECT user_id, arg_max(user_text, seq) AS user_name, count(page_id) AS created_pages,
         list_sort(list(page_title) FILTER (WHERE page_title IS NOT NULL)) AS page_titles
  FROM win GROUP BY user_id)
SELECT TIMESTAMP '2026-03-10 06:00:00' AS start_hour, TIMESTAMP '2026-03-10 12:00:00' AS end_hour,
       rank, user_id, user_name, created_pages, coalesce(page_titles, []::VARCHAR[]) AS page_titles
FROM (SELECT *, row_number() OVER (ORDER BY created_pages DESC, user_id ASC) AS rank FROM per_user)
WHERE rank <= 20
