-- Per tag set and day of asking: questions, those answered within 10 minutes, and their share.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
q AS (
  SELECT post_id, array_to_string(list_sort(list_filter(tags, lambda t: t <> '')), ';') AS tag_key, created_at AS asked_at
  FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL
),
fa AS (
  SELECT parent_id, min(created_at) AS answered_at
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT tag_key, CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS questions,
       count(*) FILTER (WHERE abs(epoch_ms(answered_at) - epoch_ms(asked_at)) <= 600000) AS in_time,
       count(*) FILTER (WHERE abs(epoch_ms(answered_at) - epoch_ms(asked_at)) <= 600000)::DOUBLE / count(*) AS in_time_rate
FROM q LEFT JOIN fa ON fa.parent_id = q.post_id GROUP BY ALL
