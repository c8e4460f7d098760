-- The delivered lines that are exactly one JSON object.
-- uses: delivered_lines
SELECT source, line_id, delivered_at, CASE WHEN json_valid(line) THEN line END AS line
FROM delivered_lines AS delivered
WHERE json_valid(delivered.line) AND regexp_matches(delivered.line, '^\s*\{')
