WITH {{views}} SELECT domain, page_id FROM domain_v
