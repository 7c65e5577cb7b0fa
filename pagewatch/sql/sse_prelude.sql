lines AS (
  SELECT frame_id, connection_id, received_at,
         list_filter(string_split_regex(frame, '\r\n|\n|\r'), lambda l: NOT starts_with(l, ':')) AS ls
  FROM feed_frames),
fields AS (
  SELECT frame_id, connection_id, received_at,
         list_transform(ls, lambda l: {'name': CASE WHEN strpos(l, ':') > 0 THEN substr(l, 1, strpos(l, ':') - 1) ELSE l END,
                                  'rest': CASE WHEN strpos(l, ':') > 0 THEN substr(l, strpos(l, ':') + 1) ELSE '' END}) AS fs
  FROM lines),
typed AS (
  SELECT frame_id, connection_id, received_at,
         coalesce(list_transform(list_filter(fs, lambda f: f.name = 'event'),
                                 lambda f: CASE WHEN starts_with(f.rest, ' ') THEN substr(f.rest, 2) ELSE f.rest END)[-1], 'message') AS type,
         CASE WHEN len(list_filter(fs, lambda f: f.name = 'data')) > 0 THEN
              array_to_string(list_transform(list_filter(fs, lambda f: f.name = 'data'),
                                             lambda f: CASE WHEN starts_with(f.rest, ' ') THEN substr(f.rest, 2) ELSE f.rest END), chr(10))
         END AS value
  FROM fields),
sse AS (SELECT frame_id, connection_id, received_at, value FROM typed WHERE type = 'message' AND length(value) > 0)
