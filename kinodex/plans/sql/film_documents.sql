-- One document per film, as a flat join with filtered distinct lists.
WITH c AS (
  SELECT l.film_work_id AS fid, l.role, p.id AS pid, p.full_name
  FROM person_film_work l LEFT JOIN person p ON p.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
),
g AS (
  SELECT DISTINCT l.film_work_id AS fid, gg.id AS gid, gg.name
  FROM genre_film_work l JOIN genre gg ON gg.id = l.genre_id
)
SELECT f.id, f.rating AS imdb_rating, CAST(18 AS INTEGER) AS age_limit,
  coalesce((SELECT list({'id': gid, 'name': name} ORDER BY gid) FROM g WHERE g.fid = f.id), []) AS genres,
  f.title, f.description,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'director'), []) AS directors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'actor'), []) AS actors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM c WHERE c.fid = f.id AND role = 'writer'), []) AS writers_names,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'actor')), []) AS actors,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'writer')), []) AS writers,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM c WHERE c.fid = f.id AND role = 'director')), []) AS directors
FROM film_work f
