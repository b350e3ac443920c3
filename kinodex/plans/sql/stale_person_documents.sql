-- Unchanged persons credited to a film that changed after the default watermark.
SELECT DISTINCT p.id AS person_id, f.id AS film_id
FROM person_film_work l JOIN person p ON p.id = l.person_id JOIN film_work f ON f.id = l.film_work_id
WHERE l.role IN ('actor', 'writer', 'director')
  AND NOT coalesce(p.modified > TIMESTAMPTZ '2024-01-01 00:00:00+00', false) AND f.modified > TIMESTAMPTZ '2024-01-01 00:00:00+00'
