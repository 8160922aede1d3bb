-- Posts as six-field log lines with their slot name.
SELECT strftime(batch_end AT TIME ZONE 'UTC', '%Y_%m_%d_%H_%M_%S') AS slot_name,
       concat_ws(',', CAST(post_id AS VARCHAR), CAST(post_type AS VARCHAR),
                 CASE WHEN parent_id IS NOT NULL THEN CAST(parent_id AS VARCHAR) WHEN post_type = 0 THEN '0' ELSE '' END,
                 coalesce(strftime(created_at AT TIME ZONE 'UTC', '%Y_%m_%d_%H_%M_%S'), ''),
                 coalesce(array_to_string(tags, ';'), ''), coalesce(CAST(user_id AS VARCHAR), '')) AS line
FROM posts
