-- Films and roles with more distinct credited people than distinct names.
WITH c AS (
  SELECT DISTINCT l.film_work_id AS fid, l.role, p.id AS pid, p.full_name
  FROM person_film_work l JOIN person p ON p.id = l.person_id JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer', 'director')
)
SELECT fid AS id, role, CAST(count(DISTINCT pid) AS INTEGER) AS people, CAST(count(DISTINCT full_name) AS INTEGER) AS names
FROM c GROUP BY fid, role HAVING count(DISTINCT pid) > count(DISTINCT full_name)
