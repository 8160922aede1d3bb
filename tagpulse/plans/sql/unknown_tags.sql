-- Typed tokens that are not known tag names.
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
)
SELECT request_id, tag FROM unk
