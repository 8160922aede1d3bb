-- Responses as observed batch by batch.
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
d AS (  -- valid answers (judged by their earliest copy), once per batch they arrive in
  SELECT DISTINCT a.answer_id, a.parent_id, a.answered_at, p.batch_end
  FROM a JOIN posts p ON p.post_id = a.answer_id
),
w AS (  -- the batch walk: first batch at or after a question's first batch that delivers an answer
  SELECT q.question_id, q.tag_key, q.asked_at, q.first_batch, c.batch_end AS answered_batch,
         c.answer_id AS first_answer_id, c.answered_at,
         abs(epoch_ms(c.answered_at) - epoch_ms(q.asked_at)) AS latency_ms
  FROM q LEFT JOIN (
    SELECT q.question_id, d.batch_end, d.answered_at, d.answer_id
    FROM q JOIN d ON d.parent_id = q.question_id AND d.batch_end >= q.first_batch
    QUALIFY row_number() OVER (PARTITION BY q.question_id ORDER BY d.batch_end, d.answered_at, d.answer_id) = 1
  ) c USING (question_id)
)
SELECT question_id, tag_key, asked_at, first_batch, answered_batch, first_answer_id, latency_ms FROM w
