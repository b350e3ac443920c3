-- The film_work table after the latest feed images are applied.
WITH latest AS (WITH ev AS (SELECT DISTINCT ON (seq) * FROM content_changes),
ok AS (
  SELECT *, (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) AS cid FROM ev
  WHERE (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(row_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NOT NULL
    AND source IN ('film_work', 'person', 'genre', 'person_film_work', 'genre_film_work')
    AND op IN ('insert', 'update', 'delete') AND NOT (op = 'delete' AND source IN ('film_work', 'person', 'genre'))
    AND NOT (source = 'film_work' AND title IS NULL)
    AND NOT (source IN ('person_film_work', 'genre_film_work') AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL)
    AND NOT (source = 'person_film_work' AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL)
    AND NOT (source = 'genre_film_work' AND (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) IS NULL)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, cid ORDER BY modified DESC, seq DESC) AS rn FROM ok)
SELECT source, cid AS id, op, seq, modified, film_work_id, person_id, genre_id, role, title, description, rating, full_name, name
FROM ranked WHERE rn = 1),
img AS (SELECT * FROM latest WHERE source = 'film_work' AND op IN ('insert', 'update'))
SELECT coalesce(f.id, i.id) AS id,
  CASE WHEN i.id IS NOT NULL AND (f.id IS NULL OR NOT coalesce(f.modified > i.modified, false)) THEN i.title ELSE f.title END AS title,
  CASE WHEN i.id IS NOT NULL AND (f.id IS NULL OR NOT coalesce(f.modified > i.modified, false)) THEN i.description ELSE f.description END AS description,
  f.creation_date,
  CASE WHEN i.id IS NOT NULL AND (f.id IS NULL OR NOT coalesce(f.modified > i.modified, false)) THEN i.rating ELSE f.rating END AS rating,
  f.type, f.created,
  CASE WHEN i.id IS NOT NULL AND (f.id IS NULL OR NOT coalesce(f.modified > i.modified, false)) THEN i.modified ELSE f.modified END AS modified
FROM film_work f FULL OUTER JOIN img i ON i.id = f.id
