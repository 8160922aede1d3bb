-- Clean distinct tag names.
WITH voc AS (
  SELECT DISTINCT regexp_replace(tag_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS tag_name FROM tag_vocabulary WHERE regexp_replace(tag_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') <> ''
)
SELECT tag_name FROM voc
