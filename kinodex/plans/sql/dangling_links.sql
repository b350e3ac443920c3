-- Link rows naming a film, person or genre that does not exist.
SELECT 'person_film_work' AS link_table, id AS link_id, 'film_work' AS missing, film_work_id AS ref
FROM person_film_work WHERE film_work_id NOT IN (SELECT id FROM film_work)
UNION ALL
SELECT 'person_film_work', id, 'person', person_id FROM person_film_work WHERE person_id NOT IN (SELECT id FROM person)
UNION ALL
SELECT 'genre_film_work', id, 'film_work', film_work_id FROM genre_film_work WHERE film_work_id NOT IN (SELECT id FROM film_work)
UNION ALL
SELECT 'genre_film_work', id, 'genre', genre_id FROM genre_film_work WHERE genre_id NOT IN (SELECT id FROM genre)
