-- Earliest valid answer per parent id.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
a AS (  -- valid answers
  SELECT post_id AS answer_id, parent_id, created_at AS answered_at, user_id
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL
),
fa AS (  -- earliest answer per parent, ties to the lowest id
  SELECT parent_id, answer_id, answered_at, user_id, count(*) OVER (PARTITION BY parent_id) AS answer_count
  FROM a QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY answered_at, answer_id) = 1
)
SELECT parent_id, answer_id, answered_at, user_id, answer_count FROM fa
