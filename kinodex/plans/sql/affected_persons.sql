-- Persons whose own row or a credited existing film changed after the default watermark.
WITH r AS (
  SELECT id, 'person' AS reason FROM person WHERE modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
  UNION ALL
  SELECT l.person_id, 'film' FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
  WHERE f.modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT id, list(DISTINCT reason ORDER BY reason) AS reasons
FROM r WHERE id IN (SELECT id FROM person) GROUP BY id
