WITH {{views}},
names AS (SELECT user_id, user_text, min(seq) AS first_seq FROM flat
          WHERE user_id IS NOT NULL AND user_text IS NOT NULL GROUP BY user_id, user_text),
last_names AS (SELECT user_id, arg_max(user_text, seq) AS last_name FROM flat
               WHERE user_id IS NOT NULL AND user_text IS NOT NULL GROUP BY user_id)
SELECT n.user_id, count(*) AS name_count, list(n.user_text ORDER BY n.first_seq) AS names, any_value(l.last_name) AS last_name
FROM names n JOIN last_names l USING (user_id)
GROUP BY n.user_id HAVING count(*) >= 2
