WITH {{views}} SELECT user_id, user_text, rev_timestamp, page_id, page_title FROM user_time_v
