-- Loose-match form of each stored key and how many keys share it.
SELECT tag_key, folded_key, count(*) OVER (PARTITION BY folded_key) AS collisions
FROM (SELECT tags AS tag_key, regexp_replace(tags, '[^\p{L}\p{Nd}]', '', 'g') AS folded_key FROM prior_stats)
