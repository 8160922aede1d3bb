-- Distinct (answerer, tag set) pairs.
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
m AS (  -- distinct (answerer, tag set) memberships
  SELECT DISTINCT a.user_id, q.tag_key FROM a JOIN q ON a.parent_id = q.question_id WHERE a.user_id IS NOT NULL
)
SELECT user_id, tag_key FROM m
