WITH v AS (
  SELECT 'page_id' AS field, page_id AS x FROM page_creations
  UNION ALL SELECT 'page_namespace', page_namespace FROM page_creations
  UNION ALL SELECT 'rev_id', rev_id FROM page_creations
  UNION ALL SELECT 'rev_len', rev_len FROM page_creations
  UNION ALL SELECT 'meta.offset', meta.offset FROM page_creations
  UNION ALL SELECT 'meta.partition', meta.partition FROM page_creations
  UNION ALL SELECT 'performer.user_id', performer.user_id FROM page_creations
  UNION ALL SELECT 'performer.user_edit_count', performer.user_edit_count FROM page_creations
  UNION ALL SELECT 'rev_slots.main.rev_slot_size', rev_slots.main.rev_slot_size FROM page_creations
  UNION ALL SELECT 'rev_slots.main.rev_slot_origin_rev_id', rev_slots.main.rev_slot_origin_rev_id FROM page_creations)
SELECT field, count(x) AS non_null, count(*) FILTER (WHERE x < -2147483648 OR x > 2147483647) AS out_of_range
FROM v GROUP BY field
