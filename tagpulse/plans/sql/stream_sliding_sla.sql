-- Per two-day window sliding by a day: in time, missed and the chance.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
q AS (  -- valid questions
  SELECT post_id AS question_id, array_to_string(list_sort(list_filter(tags, lambda t: t <> '')), ';') AS tag_key,
         created_at AS asked_at, tags, user_id, batch_end AS first_batch
  FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL
),
a AS (  -- valid answers
  SELECT post_id AS answer_id, parent_id, created_at AS answered_at, user_id
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL
),
sq AS (  -- per question: in time when the earliest answer from an hour before on is within 10 minutes
  SELECT q.question_id, q.tag_key, q.asked_at,
         coalesce(abs(epoch_ms(c.answered_at) - epoch_ms(q.asked_at)) <= 600000, false) AS in_time
  FROM q LEFT JOIN (
    SELECT q.question_id, a.answered_at FROM q JOIN a ON a.parent_id = q.question_id
      AND a.answered_at >= q.asked_at - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY q.question_id ORDER BY a.answered_at, a.answer_id) = 1) c
  USING (question_id)
)
SELECT window_start, tag_key, count(*) FILTER (WHERE in_time) AS in_time, count(*) FILTER (WHERE NOT in_time) AS missed,
       CAST(count(*) FILTER (WHERE in_time) AS DOUBLE) / count(*) AS probability
FROM (SELECT *, unnest([date_trunc('day', asked_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC',
                        (date_trunc('day', asked_at AT TIME ZONE 'UTC') - INTERVAL 1 DAY) AT TIME ZONE 'UTC']) AS window_start FROM sq)
GROUP BY ALL
