-- Canonical UUID of every distinct raw row id of the change feed.
WITH raw AS (SELECT DISTINCT row_id AS raw FROM content_changes),
s AS (
  SELECT raw, replace(regexp_replace(regexp_replace(lower(raw), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h FROM raw
)
SELECT raw, CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
  THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS id
FROM s
