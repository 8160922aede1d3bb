-- Per tag set: number, median, 90th percentile and mean of first-answer latencies.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
q AS (
  SELECT post_id, array_to_string(list_sort(list_filter(tags, lambda t: t <> '')), ';') AS tag_key, created_at AS asked_at
  FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL
),
fa AS (
  SELECT parent_id, min(created_at) AS answered_at
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL GROUP BY parent_id
),
r AS (
  SELECT tag_key, abs(epoch_ms(answered_at) - epoch_ms(asked_at)) AS latency_ms FROM q LEFT JOIN fa ON fa.parent_id = q.post_id
),
g AS (
  SELECT tag_key, list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS l, count(latency_ms) AS n FROM r GROUP BY tag_key
),
p AS (SELECT *, 0.5::DOUBLE * (n - 1) AS mid, 0.9::DOUBLE * (n - 1) AS high FROM g)
SELECT tag_key, n AS answered,  -- a position between two values takes a share of each
       CASE WHEN mid = floor(mid) THEN l[mid::BIGINT + 1]
            ELSE (ceil(mid) - mid) * l[floor(mid)::BIGINT + 1] + (mid - floor(mid)) * l[ceil(mid)::BIGINT + 1] END AS median_ms,
       CASE WHEN high = floor(high) THEN l[high::BIGINT + 1]
            ELSE (ceil(high) - high) * l[floor(high)::BIGINT + 1] + (high - floor(high)) * l[ceil(high)::BIGINT + 1] END AS p90_ms,
       list_sum(l)::DOUBLE / nullif(n, 0) AS avg_response_ms
FROM p
