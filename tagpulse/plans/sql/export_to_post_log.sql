-- A forum export as daily lines of the post log, without the posts a line would change.
WITH ex AS (
  SELECT id AS post_id, CAST(CASE WHEN post_type_id = 1 THEN 0 ELSE 1 END AS INTEGER) AS post_type,
         CASE WHEN post_type_id = 2 AND parent_id <> 0 THEN parent_id END AS parent_id,
         CASE WHEN creation_date <> '0' THEN CAST(try_strptime(creation_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN post_type_id = 1 AND tags NOT IN ('0', '') THEN regexp_extract_all(tags, '<([^>]*)>', 1) END AS tags,
         CASE WHEN owner_user_id <> 0 THEN owner_user_id END AS user_id
  FROM forum_export WHERE post_type_id IN (1, 2)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
)
SELECT strftime(date_trunc('day', created_at) + INTERVAL 1 DAY, '%Y_%m_%d_%H_%M_%S') AS slot_name,
       concat_ws(',', post_id, post_type, coalesce(parent_id, 0), strftime(created_at, '%Y_%m_%d_%H_%M_%S'),
                 coalesce(array_to_string(tags, ';'), ''), coalesce(CAST(user_id AS VARCHAR), '')) AS line
FROM ex
WHERE created_at IS NOT NULL
  AND CASE WHEN post_type = 1 THEN parent_id IS NOT NULL
           ELSE tags IS NOT NULL AND NOT regexp_matches(array_to_string(tags, ';'), '^\s|\s$|[,\r\n]')
                AND len(list_filter(tags, lambda t: t = '' OR contains(t, ';'))) = 0 END
