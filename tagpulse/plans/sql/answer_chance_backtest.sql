-- Share of questions answered in time per percentage shown to their askers.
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
s AS (
  SELECT e.slot_end AS window_end, sc.tag_key, CAST(sum(sc.in_time) AS BIGINT) AS window_in_time,
         CAST(sum(sc.missed) AS BIGINT) AS window_missed,
         CASE WHEN sum(sc.in_time) + sum(sc.missed) <> 0 THEN CAST(sum(sc.in_time) AS DOUBLE) / (sum(sc.in_time) + sum(sc.missed)) END AS probability
  FROM b e JOIN sc ON sc.slot_end > e.slot_end - INTERVAL 2 DAY AND sc.slot_end <= e.slot_end
  GROUP BY e.slot_end, sc.tag_key
),
fa AS (
  SELECT parent_id, answered_at FROM a QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY answered_at, answer_id) = 1
),
k AS (
  SELECT q.tag_key, abs(epoch_ms(fa.answered_at) - epoch_ms(q.asked_at)) AS latency_ms,
         (SELECT max(slot_end) FROM b WHERE b.slot_end <= q.asked_at) AS window_end
  FROM q LEFT JOIN fa ON fa.parent_id = q.question_id
)
SELECT CASE WHEN window_in_time + window_missed <> 0 THEN 100 * window_in_time // (window_in_time + window_missed) END AS shown_percent,
       count(*) AS questions, count(*) FILTER (WHERE latency_ms <= 600000) AS in_time,
       CAST(count(*) FILTER (WHERE latency_ms <= 600000) AS DOUBLE) / count(*) AS in_time_rate
FROM k LEFT JOIN s USING (window_end, tag_key) GROUP BY 1
