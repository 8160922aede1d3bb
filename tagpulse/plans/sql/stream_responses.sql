-- Earliest answer within [asked - 1 hour, asked + 1 day] per question.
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
)
SELECT question_id, tag_key, asked_at, answer_id AS first_answer_id, answered_at,
       abs(epoch_ms(answered_at) - epoch_ms(asked_at)) AS latency_ms
FROM (
  SELECT q.question_id, q.tag_key, q.asked_at, c.answer_id, c.answered_at FROM q LEFT JOIN (
    SELECT q.question_id, a.answer_id, a.answered_at FROM q JOIN a ON a.parent_id = q.question_id
      AND a.answered_at >= q.asked_at - INTERVAL 1 HOUR AND a.answered_at <= q.asked_at + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY q.question_id ORDER BY a.answered_at, a.answer_id) = 1) c
  USING (question_id))
