flat AS ({{flat_events}}),
domain_v AS (SELECT DISTINCT domain, page_id FROM flat WHERE domain IS NOT NULL AND page_id IS NOT NULL),
user_v AS (SELECT user_id, page_id, page_title, seq FROM flat WHERE user_id IS NOT NULL AND page_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY seq DESC) = 1),
user_time_v AS (SELECT user_id, user_text, rev_timestamp, page_id, page_title, seq FROM flat
                WHERE user_id IS NOT NULL AND user_text IS NOT NULL AND rev_timestamp IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY rev_timestamp, user_id, user_text ORDER BY seq DESC) = 1),
page_v AS (SELECT page_id, page_title, seq FROM flat WHERE page_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) = 1),
page_time_v AS (SELECT rev_timestamp, page_id, domain, user_is_bot, seq FROM flat
                WHERE rev_timestamp IS NOT NULL AND page_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC) = 1),
latest_page_v AS (SELECT * FROM flat WHERE domain IS NOT NULL AND page_id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY seq DESC) = 1)
