-- Accepted persons with a credit to an existing film in an undeclared role.
WITH rejected AS (
  SELECT id FROM person WHERE full_name IS NULL
  UNION SELECT l.person_id FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer', 'director') AND (f.rating IS NULL OR f.title IS NULL)
)
SELECT 'persons' AS target, p.id, list(DISTINCT coalesce(l.role, 'null') ORDER BY coalesce(l.role, 'null')) AS roles
FROM person p JOIN person_film_work l ON l.person_id = p.id JOIN film_work f ON f.id = l.film_work_id
WHERE (l.role IS NULL OR l.role NOT IN ('actor', 'writer', 'director')) AND p.id NOT IN (SELECT id FROM rejected)
GROUP BY p.id
