-- Films whose own row, a credited person or a linked genre changed after the default watermark.
WITH r AS (
  SELECT id, 'film' AS reason FROM film_work WHERE modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
  UNION ALL
  SELECT l.film_work_id, 'person' FROM person_film_work l JOIN person p ON p.id = l.person_id
  WHERE p.modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
  UNION ALL
  SELECT l.film_work_id, 'genre' FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  WHERE g.modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT id, list(DISTINCT reason ORDER BY reason) AS reasons
FROM r WHERE id IN (SELECT id FROM film_work) GROUP BY id
