WITH {{views}} SELECT count(*) AS page_count FROM domain_v WHERE domain = 'data.lorepedia.example'
