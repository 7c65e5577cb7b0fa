WITH {{views}} SELECT page_id, page_title FROM page_v WHERE page_id = 540003
