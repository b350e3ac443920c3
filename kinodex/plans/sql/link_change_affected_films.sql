-- Films touched by the feed's latest events, link inserts and deletes included.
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
links AS (
  SELECT source, op, (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(film_work_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) AS fid, (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(person_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) AS pid, (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', ''), '[0-9a-f]{32}') THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT replace(regexp_replace(regexp_replace(lower(genre_id), '^urn:uuid:', ''), '^\{(.*)\}$', '\1', 's'), '-', '') AS h)) END) AS gid
  FROM latest WHERE source IN ('person_film_work', 'genre_film_work')
),
r AS (
  SELECT id AS fid, 'film' AS reason FROM latest WHERE source = 'film_work'
  UNION ALL SELECT fid, 'link' FROM links
  UNION ALL SELECT c.fid, 'person' FROM (
      SELECT film_work_id AS fid, person_id AS pid FROM person_film_work
      UNION ALL SELECT fid, pid FROM links WHERE source = 'person_film_work' AND op = 'insert') c
    WHERE c.pid IN (SELECT id FROM latest WHERE source = 'person')
  UNION ALL SELECT c.fid, 'genre' FROM (
      SELECT film_work_id AS fid, genre_id AS gid FROM genre_film_work
      UNION ALL SELECT fid, gid FROM links WHERE source = 'genre_film_work' AND op = 'insert') c
    WHERE c.gid IN (SELECT id FROM latest WHERE source = 'genre')
)
SELECT fid AS id, list(DISTINCT reason ORDER BY reason) AS reasons FROM r
WHERE fid IN (SELECT id FROM film_work UNION SELECT id FROM latest WHERE source = 'film_work')
GROUP BY fid
