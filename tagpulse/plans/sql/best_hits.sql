-- Top search hit per request.
WITH ix AS (  -- term statistics of stored tag keys
  SELECT tf.tag_key, tf.term, tf.tf, tf.length, df.df FROM
    (SELECT tag_key, term, length, count(*) AS tf FROM
       (SELECT tag_key, len(ts) AS length, unnest(ts) AS term FROM
          (SELECT tags AS tag_key, regexp_extract_all(translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+(?:[.:][a-z0-9_]+)*') AS ts FROM prior_stats))
     GROUP BY ALL) tf
  JOIN (SELECT term, count(*) AS df FROM
          (SELECT DISTINCT tags AS tag_key, unnest(regexp_extract_all(translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+(?:[.:][a-z0-9_]+)*')) AS term FROM prior_stats) GROUP BY term) df
  USING (term)
),
hits AS (
  SELECT request_id, CAST(rank AS INTEGER) AS rank, tag_key, score FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, tag_key) AS rank FROM (
      SELECT rt.request_id, ix.tag_key,
             round(CAST(count(*) AS DOUBLE) / rt.n_req
                   * sum(sqrt(ix.tf) * pow(1 + ln((SELECT count(*) FROM prior_stats) / (ix.df + 1)), 2))
                   / sqrt(ix.length), 6) AS score
      FROM (SELECT request_id, len(rt) AS n_req, unnest(rt) AS term FROM
              (SELECT request_id, list_distinct(regexp_extract_all(translate(query_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+(?:[.:][a-z0-9_]+)*')) AS rt FROM search_requests)
            WHERE len(rt) > 0) rt
      JOIN ix USING (term)
      GROUP BY rt.request_id, ix.tag_key, rt.n_req, ix.length))
  WHERE rank <= 10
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
SELECT hits.request_id, hits.tag_key, hits.score, avgr.avg_response_ms, prob.probability FROM hits LEFT JOIN avgr USING (tag_key) LEFT JOIN prob USING (tag_key) WHERE hits.rank = 1
