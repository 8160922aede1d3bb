-- One summary row per tag set.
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
fa AS (  -- earliest answer per parent, ties to the lowest id
  SELECT parent_id, answer_id, answered_at, user_id, count(*) OVER (PARTITION BY parent_id) AS answer_count
  FROM a QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY answered_at, answer_id) = 1
),
r AS (
  SELECT q.question_id, q.tag_key, q.asked_at, fa.answer_id AS first_answer_id, fa.answered_at,
         abs(epoch_ms(fa.answered_at) - epoch_ms(q.asked_at)) AS latency_ms,
         fa.answer_id IS NOT NULL AS is_answered
  FROM q LEFT JOIN fa ON fa.parent_id = q.question_id
),
m AS (  -- distinct (answerer, tag set) memberships
  SELECT DISTINCT a.user_id, q.tag_key FROM a JOIN q ON a.parent_id = q.question_id WHERE a.user_id IS NOT NULL
),
aud AS (SELECT tag_key, count(*) AS audience FROM m GROUP BY tag_key)
SELECT r.tag_key, count(*) AS questions, count(*) FILTER (WHERE is_answered) AS answered,
       CASE WHEN count(*) FILTER (WHERE is_answered) <> 0
            THEN CAST(sum(latency_ms) AS DOUBLE) / count(*) FILTER (WHERE is_answered) END AS avg_response_ms,
       count(*) FILTER (WHERE latency_ms <= 600000) AS in_time,
       CAST(count(*) FILTER (WHERE latency_ms <= 600000) AS DOUBLE) / count(*) AS in_time_rate,
       coalesce(max(aud.audience), 0) AS audience
FROM r LEFT JOIN aud USING (tag_key) GROUP BY r.tag_key
