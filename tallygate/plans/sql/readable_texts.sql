-- The registries and payloads that are standard JSON. DuckDB itself lets NaN, trailing commas and repeated keys pass.
WITH parsed AS MATERIALIZED (
    SELECT text FROM (SELECT registry AS text FROM registry_snapshots UNION SELECT payload FROM envelope_log)
    WHERE json_valid(text)
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
)
SELECT text, text::JSON AS doc FROM parsed
WHERE (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(text))
