-- Rows, distinct first-column values and NULL first-column values per table.
SELECT 'film_work' AS "table", count(*) AS rows, count(DISTINCT id) AS distinct_first, count(*) FILTER (WHERE id IS NULL) AS null_first FROM film_work
UNION ALL SELECT 'person', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM person
UNION ALL SELECT 'genre', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM genre
UNION ALL SELECT 'person_film_work', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM person_film_work
UNION ALL SELECT 'genre_film_work', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM genre_film_work
UNION ALL SELECT 'content_changes', count(*), count(DISTINCT seq), count(*) FILTER (WHERE seq IS NULL) FROM content_changes
