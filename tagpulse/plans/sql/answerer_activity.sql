-- Per answerer: valid answers, first answers to valid questions, median response time.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
q AS (SELECT post_id AS question_id, created_at AS asked_at FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL),
a AS (
  SELECT post_id, parent_id, created_at AS answered_at, user_id,
         row_number() OVER (PARTITION BY parent_id ORDER BY created_at, post_id) AS place
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL
)
SELECT user_id, count(*) AS answers, count(*) FILTER (WHERE place = 1 AND question_id IS NOT NULL) AS first_answers,
       quantile_cont(abs(epoch_ms(answered_at) - epoch_ms(asked_at))::DOUBLE, 0.5) AS median_response_ms
FROM a LEFT JOIN q ON q.question_id = a.parent_id WHERE user_id IS NOT NULL GROUP BY user_id
