WITH rows AS (
  SELECT * FROM page_creations
  WHERE NOT (schema_uri IS NULL AND meta IS NULL AND database IS NULL AND page_id IS NULL AND page_title IS NULL
             AND page_namespace IS NULL AND rev_id IS NULL AND rev_timestamp IS NULL AND rev_sha1 IS NULL
             AND rev_minor_edit IS NULL AND rev_len IS NULL AND rev_content_model IS NULL AND rev_content_format IS NULL
             AND performer IS NULL AND page_is_redirect IS NULL AND comment IS NULL AND parsedcomment IS NULL
             AND rev_slots IS NULL))
SELECT min(seq) AS first_seq, max(seq) AS last_seq, any_value(meta.id) AS event_id, any_value(meta.domain) AS domain,
       any_value(page_id) AS page_id, count(*) AS deliveries
FROM rows
GROUP BY schema_uri, meta, database, page_id, page_title, page_namespace, rev_id, rev_timestamp, rev_sha1,
         rev_minor_edit, rev_len, rev_content_model, rev_content_format, performer, page_is_redirect, comment,
         parsedcomment, rev_slots
HAVING count(*) >= 2
