WITH {{views}} SELECT rev_timestamp, page_id, domain, user_is_bot FROM page_time_v
