-- Average first-answer time from the stored latency sum.
WITH avgr AS (
  SELECT tags AS tag_key, CASE WHEN no_aws <> 0 THEN CAST(ave_time AS DOUBLE) / no_aws END AS avg_response_ms
  FROM prior_stats
)
SELECT tag_key, avg_response_ms, avg_response_ms / 60000 AS avg_response_min FROM avgr
