-- State after applying every batch to the stored statistics.
WITH dq AS (  -- one copy per post id: the earliest batch
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY batch_end) = 1
),
q AS (  -- valid questions
  SELECT post_id AS question_id, array_to_string(list_sort(list_filter(tags, lambda t: t <> '')), ';') AS tag_key,
         created_at AS asked_at, tags, user_id, batch_end AS first_batch
  FROM dq WHERE post_type = 0 AND created_at IS NOT NULL AND tags IS NOT NULL
),
a AS (  -- valid answers
  SELECT post_id AS answer_id, parent_id, created_at AS answered_at, user_id
  FROM dq WHERE post_type = 1 AND created_at IS NOT NULL AND parent_id IS NOT NULL
),
d AS (  -- valid answers (judged by their earliest copy), once per batch they arrive in
  SELECT DISTINCT a.answer_id, a.parent_id, a.answered_at, p.batch_end
  FROM a JOIN posts p ON p.post_id = a.answer_id
),
w AS (  -- the batch walk: first batch at or after a question's first batch that delivers an answer
  SELECT q.question_id, q.tag_key, q.asked_at, q.first_batch, c.batch_end AS answered_batch,
         c.answer_id AS first_answer_id, c.answered_at,
         abs(epoch_ms(c.answered_at) - epoch_ms(q.asked_at)) AS latency_ms
  FROM q LEFT JOIN (
    SELECT q.question_id, d.batch_end, d.answered_at, d.answer_id
    FROM q JOIN d ON d.parent_id = q.question_id AND d.batch_end >= q.first_batch
    QUALIFY row_number() OVER (PARTITION BY q.question_id ORDER BY d.batch_end, d.answered_at, d.answer_id) = 1
  ) c USING (question_id)
),
b AS (SELECT DISTINCT batch_end AS slot_end FROM posts),
bb AS (SELECT slot_end, lag(slot_end) OVER (ORDER BY slot_end) AS prev FROM b),
sc AS (  -- slot counters as the periodic job observes them
  SELECT slot_end, tag_key, CAST(sum(in_time) AS BIGINT) AS in_time, CAST(sum(missed) AS BIGINT) AS missed FROM (
    SELECT answered_batch AS slot_end, tag_key, count(*) FILTER (WHERE latency_ms <= 600000) AS in_time,
           count(*) FILTER (WHERE latency_ms > 600000) AS missed
    FROM w WHERE answered_batch IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT b.slot_end, w.tag_key, 0, count(*)
    FROM w JOIN b ON w.asked_at >= b.slot_end - INTERVAL 1 DAY AND w.asked_at < b.slot_end
                 AND w.first_batch <= b.slot_end AND (w.answered_batch IS NULL OR w.answered_batch > b.slot_end)
    GROUP BY ALL)
  GROUP BY ALL HAVING sum(in_time) <> 0 OR sum(missed) <> 0
),
ob AS (  -- open questions after each batch
  SELECT b.slot_end, w.tag_key, count(*) AS n FROM w JOIN b
    ON w.first_batch <= b.slot_end AND (w.answered_batch IS NULL OR w.answered_batch > b.slot_end)
  GROUP BY ALL
),
ld AS (
  SELECT slot_end, tag_key, CAST(sum(lat) AS BIGINT) AS latency_delta, CAST(sum(ans) AS BIGINT) AS answered_delta,
         CAST(sum(un) AS BIGINT) AS unanswered_delta FROM (
    SELECT answered_batch AS slot_end, tag_key, latency_ms AS lat, 1 AS ans, 0 AS un FROM w WHERE answered_batch IS NOT NULL
    UNION ALL
    SELECT bb.slot_end, k.tag_key, 0, 0, coalesce(o1.n, 0) - coalesce(o0.n, 0)
    FROM bb CROSS JOIN (SELECT DISTINCT tag_key FROM w) k
    LEFT JOIN ob o1 ON o1.slot_end = bb.slot_end AND o1.tag_key = k.tag_key
    LEFT JOIN ob o0 ON o0.slot_end = bb.prev AND o0.tag_key = k.tag_key)
  GROUP BY ALL HAVING sum(lat) <> 0 OR sum(ans) <> 0 OR sum(un) <> 0
),
leaving AS (  -- slots leaving the two-slot window at each batch, each once
  SELECT bb.slot_end AS at_batch, s.slot_end AS slot FROM bb JOIN b s
    ON s.slot_end <= bb.slot_end - INTERVAL 2 DAY AND (bb.prev IS NULL OR s.slot_end > bb.prev - INTERVAL 2 DAY)
),
wd AS (
  SELECT slot_end, tag_key, CAST(sum(di) AS BIGINT) AS delta_in_time, CAST(sum(dm) AS BIGINT) AS delta_missed FROM (
    SELECT slot_end, tag_key, in_time AS di, missed AS dm FROM sc
    UNION ALL
    SELECT l.at_batch, sc.tag_key, -sc.in_time, -sc.missed FROM leaving l JOIN sc ON sc.slot_end = l.slot)
  GROUP BY ALL
),
deltas AS (  -- every change to the state, keyed by the batch that makes it
  SELECT slot_end, tag_key, latency_delta AS total_latency_ms, answered_delta AS answered,
         unanswered_delta AS unanswered, 0 AS window_in_time, 0 AS window_missed FROM ld
  UNION ALL
  SELECT slot_end, tag_key, 0, 0, 0, delta_in_time, delta_missed FROM wd
),
prior AS (
  SELECT tags AS tag_key, CAST(ave_time AS BIGINT) AS total_latency_ms, CAST(no_aws AS BIGINT) AS answered,
         CAST(no_no_aws AS BIGINT) AS unanswered, CAST(part_aws_in_num AS BIGINT) AS window_in_time,
         CAST(part_aws_no_in_num AS BIGINT) AS window_missed
  FROM prior_stats
)
SELECT tag_key, CAST(sum(total_latency_ms) AS BIGINT) AS total_latency_ms, CAST(sum(answered) AS BIGINT) AS answered,
       CAST(sum(unanswered) AS BIGINT) AS unanswered, CAST(sum(window_in_time) AS BIGINT) AS window_in_time,
       CAST(sum(window_missed) AS BIGINT) AS window_missed FROM (
  SELECT * FROM prior
  UNION ALL SELECT tag_key, total_latency_ms, answered, unanswered, window_in_time, window_missed FROM deltas)
GROUP BY tag_key
