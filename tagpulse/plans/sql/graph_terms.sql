-- Stored keys encoded as graph tokens and back.
SELECT tags AS tag_key, translate(tags, ';-', ':_') AS graph_term,
       translate(translate(tags, ';-', ':_'), ':_', ';-') AS decoded_key,
       translate(translate(tags, ';-', ':_'), ':_', ';-') = tags AS round_trips
FROM prior_stats
