-- Distinct feed events that cannot be applied, with every reason.
WITH ev AS (SELECT DISTINCT ON (seq) * FROM content_changes),
r AS (
  SELECT seq, list_filter([
    CASE WHEN (source = 'film_work' AND title IS NULL)
           OR (source IN ('person_film_work', 'genre_film_work') AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL)
           OR (source = 'person_film_work' AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL)
           OR (source = 'genre_film_work' AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL) THEN 'image' END,
    CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete')
           OR (op = 'delete' AND source IN ('film_work', 'person', 'genre')) THEN 'op' END,
    CASE WHEN (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL THEN 'row_id' END,
    CASE WHEN source IS NULL OR source NOT IN ('film_work', 'person', 'genre', 'person_film_work', 'genre_film_work') THEN 'source' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ev
)
SELECT seq, reasons FROM r WHERE len(reasons) > 0
