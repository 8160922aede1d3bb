-- How each tag set's audience grows from batch to batch.
WITH dq AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1),
q AS (
  SELECT post_id, batch_end, array_to_string(list_sort(list_filter(tags, lambda t: t <> '')), ';') AS tag_key
  FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL
),
a AS (SELECT * FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL AND user_id IS NOT NULL),
m AS (
  SELECT a.user_id, q.tag_key, min(greatest(a.batch_end, q.batch_end)) AS slot_end
  FROM a JOIN q ON q.post_id = a.parent_id GROUP BY ALL
),
n AS (SELECT slot_end, tag_key, count(*) AS new_answerers FROM m GROUP BY ALL)
SELECT slot_end, tag_key, new_answerers, CAST(sum(new_answerers) OVER (PARTITION BY tag_key ORDER BY slot_end) AS BIGINT) AS audience FROM n
