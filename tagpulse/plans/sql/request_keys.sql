-- Typed text as exact tag-set keys.
WITH rk AS (
  SELECT request_id, array_to_string(list_sort(tok), ';') AS request_key, CAST(len(tok) AS INTEGER) AS n_tokens, tok
  FROM (SELECT request_id, list_filter(regexp_split_to_array(query_text, '[\s\v\x{85}\p{Z}]+'), lambda t: t <> '') AS tok FROM search_requests)
  WHERE len(tok) > 0
)
SELECT request_id, request_key, n_tokens FROM rk
