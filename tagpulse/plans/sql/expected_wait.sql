-- Product-limit estimate of the time to a first answer, open questions included.
WITH r AS (SELECT * FROM ({{question_responses}}) x),
dq AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1),
ends AS (
  SELECT max(created_at) AS now FROM dq
  WHERE (post_type = 0 AND tags IS NOT NULL) OR (post_type = 1 AND parent_id IS NOT NULL)
),
w AS (
  SELECT tag_key, coalesce(latency_ms, epoch_ms(now) - epoch_ms(asked_at)) AS wait, count(latency_ms) AS d, count(*) AS c
  FROM r, ends GROUP BY ALL
),
n AS (SELECT *, 1 - d / sum(c) OVER (PARTITION BY tag_key ORDER BY wait DESC) AS stay FROM w),
s AS (SELECT *, product(stay) OVER (PARTITION BY tag_key ORDER BY wait) AS waiting FROM n)
SELECT tag_key, CAST(sum(c) AS BIGINT) AS questions, CAST(sum(d) AS BIGINT) AS answered,
       min(wait) FILTER (WHERE d > 0 AND waiting <= 0.5 + 1e-9) AS median_wait_ms,
       1 - coalesce(min(waiting) FILTER (WHERE wait <= 86400000), 1) AS day_chance
FROM s GROUP BY tag_key
