-- Typed posts from raw post-log lines.
WITH l AS (
  SELECT file_name, line, len(parts) AS n,
         regexp_replace(parts[1], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS id_s, regexp_replace(parts[2], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS type_s, regexp_replace(parts[3], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS parent_s,
         regexp_replace(parts[4], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS time_s, regexp_replace(parts[5], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS tags_s, regexp_replace(parts[6], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS user_s
  FROM (SELECT file_name, line, string_split(line, ',') AS parts FROM post_lines)
),
lt AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_s, '[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}') THEN
      CASE WHEN substr(time_s, 12, 2) = '24'
           THEN try_strptime(substr(time_s, 1, 11) || '00' || substr(time_s, 14), '%Y_%m_%d_%H_%M_%S') + INTERVAL 1 DAY
           ELSE try_strptime(time_s, '%Y_%m_%d_%H_%M_%S') END END AS created,
    CASE WHEN n NOT IN (5, 6) THEN 'fields'
         WHEN NOT (regexp_full_match(id_s, '-?[0-9]+') AND TRY_CAST(id_s AS BIGINT) IS NOT NULL) THEN 'id'
         WHEN type_s NOT IN ('0', '1') THEN 'type'
         WHEN NOT (regexp_full_match(parent_s, '-?[0-9]+') AND TRY_CAST(parent_s AS BIGINT) IS NOT NULL) THEN 'parent'
    END AS early_reason
  FROM l
),
lr AS (
  SELECT *, coalesce(early_reason,
    CASE WHEN created IS NULL THEN 'time'
         WHEN n = 6 AND user_s <> '' AND NOT (regexp_full_match(user_s, '-?[0-9]+') AND TRY_CAST(user_s AS BIGINT) IS NOT NULL) THEN 'user'
    END) AS reason
  FROM lt
)
SELECT CAST(id_s AS BIGINT) AS post_id, CAST(type_s AS INTEGER) AS post_type,
       CASE WHEN type_s = '1' THEN CAST(parent_s AS BIGINT) END AS parent_id,
       created AS created_at,
       CASE WHEN type_s = '0' THEN list_filter(string_split(tags_s, ';'), lambda t: t <> '') END AS tags,
       CASE WHEN n = 6 AND user_s <> '' THEN CAST(user_s AS BIGINT) END AS user_id,
       strptime(file_name, '%Y_%m_%d_%H_%M_%S') AS slot_end
FROM lr WHERE reason IS NULL
