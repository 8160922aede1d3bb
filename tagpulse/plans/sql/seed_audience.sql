-- Seed answerers in MD5 order, up to the sample size.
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
),
seeds AS (
  SELECT request_id, array_to_string(list_sort(list_filter(string_split(CASE WHEN contains(start_key, ':') AND NOT contains(start_key, ';') THEN translate(start_key, ':_', ';-') ELSE start_key END, ';'), lambda t: t <> '')), ';') AS seed_key, coalesce(sample_size, 2000) AS sample_size,
         coalesce(size, 100) AS size, coalesce(min_doc_count, 1) AS min_doc_count
  FROM explore_requests
),
sa AS (
  SELECT request_id, seed_key, user_id, sample_rank FROM (
    SELECT s.request_id, s.seed_key, m.user_id, s.sample_size,
           row_number() OVER (PARTITION BY s.request_id ORDER BY md5(CAST(m.user_id AS VARCHAR)), m.user_id) AS sample_rank
    FROM seeds s JOIN m ON m.tag_key = s.seed_key)
  WHERE sample_rank <= sample_size
)
SELECT request_id, seed_key, user_id, CAST(sample_rank AS INTEGER) AS sample_rank FROM sa
