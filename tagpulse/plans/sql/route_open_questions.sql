-- Six most helpful answerers of the tag set of each unanswered question.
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
c AS (  -- candidates: questions of the tag set the user answered, and answered first
  SELECT q.tag_key, a.user_id, count(DISTINCT q.question_id) AS answered,
         count(DISTINCT q.question_id) FILTER (WHERE fa.user_id = a.user_id) AS first_answers
  FROM a JOIN q ON a.parent_id = q.question_id JOIN fa ON fa.parent_id = q.question_id
  WHERE a.user_id IS NOT NULL GROUP BY ALL
)
SELECT q.question_id,
       row_number() OVER (PARTITION BY q.question_id ORDER BY c.first_answers DESC, c.answered DESC, c.user_id) AS rank,
       q.tag_key, c.user_id, c.first_answers, c.answered
FROM q JOIN r USING (question_id) JOIN c ON c.tag_key = q.tag_key
WHERE NOT r.is_answered AND c.user_id IS DISTINCT FROM q.user_id
QUALIFY rank <= 6
