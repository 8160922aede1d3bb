-- Exact lookup of typed combinations.
WITH rk AS (
  SELECT request_id, array_to_string(list_sort(tok), ';') AS request_key, CAST(len(tok) AS INTEGER) AS n_tokens, tok
  FROM (SELECT request_id, list_filter(regexp_split_to_array(query_text, '[\s\v\x{85}\p{Z}]+'), lambda t: t <> '') AS tok FROM search_requests)
  WHERE len(tok) > 0
),
voc AS (
  SELECT DISTINCT regexp_replace(tag_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS tag_name FROM tag_vocabulary WHERE regexp_replace(tag_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') <> ''
),
unk AS (
  SELECT DISTINCT request_id, tag FROM (SELECT request_id, unnest(tok) AS tag FROM rk)
  WHERE tag NOT IN (SELECT tag_name FROM voc)
),
avgr AS (
  SELECT tags AS tag_key, CASE WHEN no_aws <> 0 THEN CAST(ave_time AS DOUBLE) / no_aws END AS avg_response_ms
  FROM prior_stats
),
prob AS (
  SELECT tags AS tag_key,
         CASE WHEN part_aws_in_num + part_aws_no_in_num <> 0
              THEN CAST(part_aws_in_num AS DOUBLE) / (part_aws_in_num + part_aws_no_in_num) END AS probability
  FROM prior_stats
)
SELECT rk.request_id, rk.request_key,
       CASE WHEN s.tags IS NOT NULL THEN 'found'
            WHEN rk.request_id IN (SELECT request_id FROM unk) THEN 'unknown_tag'
            ELSE 'unknown_combination' END AS outcome,
       CAST(s.no_aws AS BIGINT) AS answered,
       CASE WHEN s.tags IS NOT NULL THEN avgr.avg_response_ms END AS avg_response_ms,
       CASE WHEN s.tags IS NOT NULL THEN prob.probability END AS probability
FROM rk LEFT JOIN prior_stats s ON s.tags = rk.request_key
LEFT JOIN avgr ON avgr.tag_key = rk.request_key LEFT JOIN prob ON prob.tag_key = rk.request_key
