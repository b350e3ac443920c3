-- Documents each target holds after a full load (accepted and not refused).
WITH c AS (
  SELECT l.film_work_id AS fid, l.role, p.id AS pid, p.full_name
  FROM person_film_work l LEFT JOIN person p ON p.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
),
g AS (
  SELECT DISTINCT l.film_work_id AS fid, gg.id AS gid, gg.name
  FROM genre_film_work l JOIN genre gg ON gg.id = l.genre_id
),
docs AS (
  SELECT f.id, f.rating AS imdb_rating, CAST(18 AS INTEGER) AS age_limit,
  coalesce((SELECT list({'id': gid, 'name': name} ORDER BY gid) FROM g WHERE g.fid = f.id), []) AS genres,
  f.title, f.description,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'director'), []) AS directors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'actor'), []) AS actors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'writer'), []) AS writers_names,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'actor')), []) AS actors,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'writer')), []) AS writers,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'director')), []) AS directors
FROM film_work f
),
movies AS (
  SELECT * FROM docs
  WHERE imdb_rating IS NOT NULL AND title IS NOT NULL AND coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
    AND len(list_filter(genres, lambda x: x.id IS NULL OR x.name IS NULL)) = 0
    AND len(list_filter(actors, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
    AND len(list_filter(writers, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
    AND len(list_filter(directors, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
),
persons AS (
  SELECT p.id FROM person p
  WHERE p.full_name IS NOT NULL
    AND p.id NOT IN (SELECT l.person_id FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
                     WHERE l.role IN ('actor', 'writer', 'director') AND (f.rating IS NULL OR f.title IS NULL))
    AND p.id NOT IN (SELECT l.person_id FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
                     WHERE l.role IS NULL OR l.role NOT IN ('actor', 'writer', 'director'))
),
genres AS (SELECT * FROM genre WHERE name IS NOT NULL AND coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false))
SELECT 'movies' AS target, count(*) AS hits FROM movies
UNION ALL SELECT 'persons', count(*) FROM persons
UNION ALL SELECT 'genres', count(*) FROM genres
