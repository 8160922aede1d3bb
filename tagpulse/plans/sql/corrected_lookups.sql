-- Typed tags corrected to the nearest known names, and the corrected tag set's statistics.
WITH voc AS (SELECT * FROM ({{vocabulary_tags}}) v),
wide AS (SELECT string_agg(chr(CAST(65248 + i AS INTEGER)), '' ORDER BY i) AS f, string_agg(chr(CAST(i AS INTEGER)), '' ORDER BY i) AS t FROM range(33, 127) r(i)),
shift AS (SELECT f || 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS f, translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || 'abcdefghijklmnopqrstuvwxyz' AS t FROM wide),
tok AS (
  SELECT request_id, tok FROM (
    SELECT request_id, unnest(regexp_split_to_array(query_text, '[\s\v\x{85}\p{Z}]+')) AS tok FROM search_requests)
  WHERE regexp_matches(tok, '[\p{L}\p{Nd}]')
),
uses AS (
  SELECT tag_name, count(DISTINCT tags) AS n FROM (SELECT tags, unnest(string_split(tags, ';')) AS tag_name FROM prior_stats) GROUP BY ALL
),
near AS (
  SELECT u.tok, voc.tag_name, levenshtein(translate(u.tok, f, t), translate(voc.tag_name, f, t)) AS edits
  FROM (SELECT DISTINCT tok FROM tok WHERE tok NOT IN (SELECT tag_name FROM voc)) u, voc, shift LEFT JOIN uses ON uses.tag_name = voc.tag_name
  QUALIFY row_number() OVER (PARTITION BY u.tok ORDER BY edits, coalesce(uses.n, 0) DESC, voc.tag_name) = 1
),
k AS (
  SELECT request_id, array_to_string(list_sort(list(DISTINCT coalesce(near.tag_name, tok.tok))), ';') AS corrected_key,
         CAST(coalesce(sum(edits), 0) AS BIGINT) AS edits
  FROM tok LEFT JOIN near USING (tok) GROUP BY request_id
)
SELECT request_id, corrected_key, edits, s.tags IS NOT NULL AS found,
       CASE WHEN no_aws <> 0 THEN CAST(ave_time AS DOUBLE) / no_aws END AS avg_response_ms,
       CASE WHEN part_aws_in_num + part_aws_no_in_num <> 0
            THEN CAST(part_aws_in_num AS DOUBLE) / (part_aws_in_num + part_aws_no_in_num) END AS probability
FROM k LEFT JOIN prior_stats s ON s.tags = k.corrected_key
