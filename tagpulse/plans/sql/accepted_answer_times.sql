-- Time to the first and to the accepted answer per tag set of a forum export.
WITH ex AS (
  SELECT id, post_type_id, accepted_answer_id, parent_id, tags,
         CASE WHEN creation_date <> '0' THEN CAST(try_strptime(creation_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS created_at
  FROM forum_export WHERE post_type_id IN (1, 2) QUALIFY row_number() OVER (PARTITION BY id) = 1
),
q AS (
  SELECT id, accepted_answer_id, created_at,
         array_to_string(list_sort(list_filter(regexp_extract_all(tags, '<([^>]*)>', 1), lambda t: t <> '')), ';') AS tag_key
  FROM ex WHERE post_type_id = 1 AND created_at IS NOT NULL AND tags NOT IN ('0', '')
),
a AS (SELECT id, parent_id, created_at FROM ex WHERE post_type_id = 2 AND created_at IS NOT NULL AND parent_id <> 0),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY created_at, id) = 1),
r AS (
  SELECT q.tag_key, a.id AS accepted_id, f.id AS first_id,
         CASE WHEN a.id IS NOT NULL THEN abs(epoch_ms(f.created_at) - epoch_ms(q.created_at)) END AS first_ms,
         abs(epoch_ms(a.created_at) - epoch_ms(q.created_at)) AS accepted_ms
  FROM q LEFT JOIN f ON f.parent_id = q.id LEFT JOIN a ON a.id = q.accepted_answer_id AND a.parent_id = q.id
)
SELECT tag_key, count(*) AS questions, count(accepted_id) AS accepted, count(*) FILTER (WHERE accepted_id = first_id) AS first_accepted,
       CAST(quantile_cont(first_ms, 0.5) AS DOUBLE) AS median_first_ms, CAST(quantile_cont(accepted_ms, 0.5) AS DOUBLE) AS median_accepted_ms
FROM r GROUP BY tag_key
