-- The last value of every top-level field in each delivered line that is one JSON object.
-- uses: json_objects
SELECT source, line_id, delivered_at, entry.key AS field, entry.type AS kind, entry.value
FROM json_objects, json_each(line) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY source, line_id, entry.key)
