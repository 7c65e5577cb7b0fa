WITH {{views}}
SELECT domain, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS no_user_id, count(*) FILTER (WHERE user_text IS NULL) AS no_user_text,
       count(*) FILTER (WHERE user_is_bot IS NULL) AS no_bot_flag, count(*) FILTER (WHERE page_id IS NULL) AS no_page_id,
       count(*) FILTER (WHERE page_title IS NULL) AS no_title, count(*) FILTER (WHERE rev_timestamp IS NULL) AS no_time
FROM flat GROUP BY domain
