-- Per batch: last post time, next free post id, row count.
SELECT batch_end, max(created_at) AS last_created_at, max(post_id) + 1 AS next_post_id, count(*) AS row_count
FROM posts GROUP BY batch_end
