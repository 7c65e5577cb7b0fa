WITH {{views}} SELECT seq, domain, page_id, user_id, user_text, user_is_bot, page_title, rev_timestamp FROM latest_page_v
