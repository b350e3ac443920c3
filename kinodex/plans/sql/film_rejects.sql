-- Films failing the movies contract, with every failing path.
WITH c AS (
  SELECT l.film_work_id AS fid, l.role, p.id AS pid, p.full_name
  FROM person_film_work l LEFT JOIN person p ON p.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
),
e AS (
  SELECT id, 'imdb_rating' AS path FROM film_work WHERE rating IS NULL
  UNION ALL SELECT id, 'title' FROM film_work WHERE title IS NULL
  UNION ALL SELECT id, 'id' FROM film_work
    WHERE NOT coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
  UNION ALL SELECT l.film_work_id, 'genres.name' FROM genre_film_work l JOIN genre g ON g.id = l.genre_id WHERE g.name IS NULL
  UNION ALL SELECT fid, role || 's.id' FROM c WHERE pid IS NULL
  UNION ALL SELECT fid, role || 's.full_name' FROM c WHERE full_name IS NULL
)
SELECT id, list(DISTINCT path ORDER BY path) AS errors FROM e WHERE id IN (SELECT id FROM film_work) GROUP BY id
