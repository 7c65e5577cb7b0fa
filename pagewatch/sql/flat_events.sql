-- Flat events of the archive: one row per page_creations row, event time parsed as UTC.
SELECT seq,
       meta.domain AS domain,
       performer.user_id AS user_id,
       performer.user_text AS user_text,
       performer.user_is_bot AS user_is_bot,
       page_id,
       page_title,
       CASE WHEN regexp_full_match(rev_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(rev_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                               THEN rev_timestamp ELSE rev_timestamp || 'Z' END AS TIMESTAMPTZ))
       END AS rev_timestamp
FROM page_creations
