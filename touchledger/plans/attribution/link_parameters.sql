-- The requests whose parameters are one strict JSON object with no key twice.
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside the strings.
WITH objects AS MATERIALIZED (
    SELECT id, server_name, query_parameters AS parameters
    FROM interaction_logs
    WHERE json_valid(query_parameters)
      AND regexp_matches(query_parameters, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(query_parameters, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), repeating AS (
    SELECT o.id FROM objects o, json_tree(o.parameters) node GROUP BY o.id, node.parent, node.key HAVING count(*) > 1
)
SELECT * FROM objects ANTI JOIN repeating USING (id)
