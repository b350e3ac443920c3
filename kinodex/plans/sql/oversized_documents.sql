-- Persons whose three role lists hold more than 100 film entries together.
WITH c AS (
  SELECT DISTINCT l.person_id, l.role, f.id
  FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id JOIN person p ON p.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
),
n AS (SELECT person_id, role, count(*) AS k FROM c GROUP BY ALL)
SELECT person_id AS id, CAST(sum(k) AS BIGINT) AS entries, arg_max(role, k * 10 - CASE role WHEN 'actor' THEN 0 WHEN 'director' THEN 1 ELSE 2 END) AS largest_role
FROM n GROUP BY person_id HAVING sum(k) > 100
