-- Rows statistics ignore, with the first failing check.
SELECT post_id, post_type, batch_end, reason FROM (
  SELECT *, CASE WHEN post_type IS NULL OR post_type NOT IN (0, 1) THEN 'type'
                 WHEN created_at IS NULL THEN 'time'
                 WHEN post_type = 0 AND tags IS NULL THEN 'tags'
                 WHEN post_type = 1 AND parent_id IS NULL THEN 'parent' END AS reason
  FROM posts)
WHERE reason IS NOT NULL
