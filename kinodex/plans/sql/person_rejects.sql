-- Persons failing the persons contract, with every failing path.
WITH e AS (
  SELECT id, 'full_name' AS path FROM person WHERE full_name IS NULL
  UNION ALL
  SELECT l.person_id, 'films.' || l.role || '.imdb_rating'
  FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer', 'director') AND f.rating IS NULL
  UNION ALL
  SELECT l.person_id, 'films.' || l.role || '.title'
  FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer', 'director') AND f.title IS NULL
)
SELECT id, list(DISTINCT path ORDER BY path) AS errors FROM e WHERE id IN (SELECT id FROM person) GROUP BY id
