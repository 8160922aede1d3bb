-- Stored chance of an answer within ten minutes, and its truncated percentage.
SELECT tags AS tag_key,
       CASE WHEN part_aws_in_num + part_aws_no_in_num <> 0
            THEN CAST(part_aws_in_num AS DOUBLE) / (part_aws_in_num + part_aws_no_in_num) END AS probability,
       CASE WHEN part_aws_in_num + part_aws_no_in_num <> 0
            THEN (100 * CAST(part_aws_in_num AS BIGINT)) // (part_aws_in_num + part_aws_no_in_num) END AS percent
FROM prior_stats
