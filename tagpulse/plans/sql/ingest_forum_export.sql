-- A forum export normalised to typed posts.
WITH ex AS (
  SELECT id AS post_id, CAST(CASE WHEN post_type_id = 1 THEN 0 ELSE 1 END AS INTEGER) AS post_type,
         CASE WHEN post_type_id = 2 AND parent_id <> 0 THEN parent_id END AS parent_id,
         CASE WHEN creation_date <> '0' THEN CAST(try_strptime(creation_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN post_type_id = 1 AND tags NOT IN ('0', '') THEN regexp_extract_all(tags, '<([^>]*)>', 1) END AS tags,
         CASE WHEN owner_user_id <> 0 THEN owner_user_id END AS user_id
  FROM forum_export WHERE post_type_id IN (1, 2)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
)
SELECT post_id, post_type, parent_id, created_at, tags, user_id FROM ex
