WITH {{views}} SELECT user_id, page_id, page_title FROM user_v WHERE user_id = 41
