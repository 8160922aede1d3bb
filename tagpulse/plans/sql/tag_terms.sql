-- Term statistics of the search index.
WITH ix AS (  -- term statistics of stored tag keys
  SELECT tf.tag_key, tf.term, tf.tf, tf.length, df.df FROM
    (SELECT tag_key, term, length, count(*) AS tf FROM
       (SELECT tag_key, len(ts) AS length, unnest(ts) AS term FROM
          (SELECT tags AS tag_key, regexp_extract_all(translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+(?:[.:][a-z0-9_]+)*') AS ts FROM prior_stats))
     GROUP BY ALL) tf
  JOIN (SELECT term, count(*) AS df FROM
          (SELECT DISTINCT tags AS tag_key, unnest(regexp_extract_all(translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+(?:[.:][a-z0-9_]+)*')) AS term FROM prior_stats) GROUP BY term) df
  USING (term)
)
SELECT tag_key, term, tf, length, df FROM ix
