-- Tag sets whose state after all batches differs from the whole history.
WITH s AS (SELECT * FROM ({{incremental_update}}) x), c AS (SELECT * FROM ({{merge_stats}}) y)
SELECT tag_key, coalesce(s.total_latency_ms, 0) AS stored_latency_ms, coalesce(c.total_latency_ms, 0) AS correct_latency_ms,
       coalesce(s.answered, 0) AS stored_answered, coalesce(c.answered, 0) AS correct_answered,
       coalesce(s.unanswered, 0) AS stored_unanswered, coalesce(c.unanswered, 0) AS correct_unanswered
FROM s FULL JOIN c USING (tag_key)
WHERE stored_latency_ms <> correct_latency_ms OR stored_answered <> correct_answered OR stored_unanswered <> correct_unanswered
