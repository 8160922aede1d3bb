-- In-time rate of each tag set with and without one of its tags.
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
k AS (  -- rate per tag set
  SELECT tag_key, count(*) AS questions, CAST(count(*) FILTER (WHERE latency_ms <= 600000) AS DOUBLE) / count(*) AS rate FROM r GROUP BY tag_key
),
p AS (SELECT *, list_filter(string_split(tag_key, ';'), lambda t: t <> '') AS parts FROM k),
e AS (SELECT *, unnest(list_distinct(parts)) AS added_tag FROM p),
x AS (
  SELECT *, array_to_string(parts[:list_position(parts, added_tag) - 1] || parts[list_position(parts, added_tag) + 1:], ';') AS base_key FROM e
)
SELECT x.base_key, x.added_tag, x.tag_key AS extended_key, k.questions AS base_questions, x.questions AS extended_questions,
       k.rate AS base_in_time_rate, x.rate AS extended_in_time_rate, x.rate - k.rate AS gain
FROM x JOIN k ON k.tag_key = x.base_key
