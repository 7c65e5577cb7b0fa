WITH {{views}} SELECT DISTINCT domain FROM domain_v
