-- Best hit per search request and its alternatives.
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
dq AS (  -- one copy per post id: the earliest batch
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
m AS (  -- distinct (answerer, tag set) memberships
  SELECT DISTINCT a.user_id, q.tag_key FROM a JOIN q ON a.parent_id = q.question_id WHERE a.user_id IS NOT NULL
),
aud AS (SELECT tag_key, count(*) AS audience FROM m GROUP BY tag_key),
e AS (  -- co-answer edges over all users
  SELECT m1.tag_key AS source_key, m2.tag_key AS target_key, count(*) AS shared_users
  FROM m m1 JOIN m m2 USING (user_id) GROUP BY ALL
),
prob AS (
  SELECT tags AS tag_key,
         CASE WHEN part_aws_in_num + part_aws_no_in_num <> 0
              THEN CAST(part_aws_in_num AS DOUBLE) / (part_aws_in_num + part_aws_no_in_num) END AS probability
  FROM prior_stats
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, seed_key, alternative_key, shared_users,
       CAST(shared_users AS DOUBLE) / aud.audience AS relevancy,
       p1.probability AS seed_probability, p2.probability AS alternative_probability
FROM (
  SELECT h.request_id, h.tag_key AS seed_key, e.target_key AS alternative_key, e.shared_users,
         row_number() OVER (PARTITION BY h.request_id ORDER BY e.shared_users DESC, e.target_key) AS rank
  FROM hits h JOIN e ON e.source_key = h.tag_key AND e.target_key <> h.tag_key WHERE h.rank = 1) x
LEFT JOIN aud ON aud.tag_key = x.seed_key
LEFT JOIN prob p1 ON p1.tag_key = x.seed_key LEFT JOIN prob p2 ON p2.tag_key = x.alternative_key
WHERE rank <= 6
