-- Audience sizes and shared answerers per compare request.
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
aud AS (SELECT tag_key, count(*) AS audience FROM m GROUP BY tag_key),
e AS (  -- co-answer edges over all users
  SELECT m1.tag_key AS source_key, m2.tag_key AS target_key, count(*) AS shared_users
  FROM m m1 JOIN m m2 USING (user_id) GROUP BY ALL
)
SELECT p.request_id, p.source_key, p.target_key, coalesce(a1.audience, 0) AS source_size,
       coalesce(a2.audience, 0) AS target_size, coalesce(e.shared_users, 0) AS shared_users,
       CASE WHEN coalesce(a1.audience, 0) <> 0 THEN CAST(coalesce(e.shared_users, 0) AS DOUBLE) / a1.audience END AS relevancy
FROM (SELECT request_id, array_to_string(list_sort(list_filter(string_split(CASE WHEN contains(source_key, ':') AND NOT contains(source_key, ';') THEN translate(source_key, ':_', ';-') ELSE source_key END, ';'), lambda t: t <> '')), ';') AS source_key, array_to_string(list_sort(list_filter(string_split(CASE WHEN contains(target_key, ':') AND NOT contains(target_key, ';') THEN translate(target_key, ':_', ';-') ELSE target_key END, ';'), lambda t: t <> '')), ';') AS target_key FROM compare_requests) p
LEFT JOIN aud a1 ON a1.tag_key = p.source_key
LEFT JOIN aud a2 ON a2.tag_key = p.target_key
LEFT JOIN e ON e.source_key = p.source_key AND e.target_key = p.target_key
