-- Stored statistics with keyed single-field patches applied.
WITH p AS (
  SELECT tag_key, field, value FROM stat_patches
  WHERE field IN ('ave_time', 'no_aws', 'no_no_aws', 'part_aws_in_num', 'part_aws_no_in_num') AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag_key, field ORDER BY patched_at DESC, patch_id DESC) = 1
),
pw AS (
  SELECT tag_key, max(value) FILTER (WHERE field = 'ave_time') AS ave_time, max(value) FILTER (WHERE field = 'no_aws') AS no_aws, max(value) FILTER (WHERE field = 'no_no_aws') AS no_no_aws, max(value) FILTER (WHERE field = 'part_aws_in_num') AS part_aws_in_num, max(value) FILTER (WHERE field = 'part_aws_no_in_num') AS part_aws_no_in_num
  FROM p GROUP BY tag_key
)
SELECT s.tags, CAST(coalesce(pw.ave_time, s.ave_time) AS BIGINT) AS ave_time, CAST(coalesce(pw.no_aws, s.no_aws) AS BIGINT) AS no_aws, CAST(coalesce(pw.no_no_aws, s.no_no_aws) AS BIGINT) AS no_no_aws, CAST(coalesce(pw.part_aws_in_num, s.part_aws_in_num) AS BIGINT) AS part_aws_in_num, CAST(coalesce(pw.part_aws_no_in_num, s.part_aws_no_in_num) AS BIGINT) AS part_aws_no_in_num
FROM prior_stats s LEFT JOIN pw ON pw.tag_key = s.tags
