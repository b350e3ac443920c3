-- Changed films built from the flat five-table join filtered before grouping.
WITH flat AS (
  SELECT f.id AS fid, f.modified AS fm, l.role, p.id AS pid, p.full_name, p.modified AS pm,
         gg.id AS gid, gg.name AS gname, gg.modified AS gm
  FROM film_work f
  LEFT JOIN person_film_work l ON l.film_work_id = f.id
  LEFT JOIN person p ON p.id = l.person_id
  LEFT JOIN genre_film_work gl ON gl.film_work_id = f.id
  LEFT JOIN genre gg ON gg.id = gl.genre_id
),
kept AS (
  SELECT * FROM flat
  WHERE coalesce(fm > TIMESTAMPTZ '2024-01-01 00:00:00+00', false) OR coalesce(pm > TIMESTAMPTZ '2024-01-01 00:00:00+00', false) OR coalesce(gm > TIMESTAMPTZ '2024-01-01 00:00:00+00', false)
)
SELECT f.id, f.rating AS imdb_rating, CAST(18 AS INTEGER) AS age_limit,
  coalesce((SELECT list(DISTINCT {'id': gid, 'name': gname} ORDER BY {'id': gid, 'name': gname}) FILTER (WHERE gid IS NOT NULL) FROM kept k WHERE k.fid = f.id), []) AS genres,
  f.title, f.description,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM kept k WHERE k.fid = f.id AND role = 'director'), []) AS directors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM kept k WHERE k.fid = f.id AND role = 'actor'), []) AS actors_names,
  coalesce((SELECT list(DISTINCT full_name ORDER BY full_name) FILTER (WHERE full_name IS NOT NULL) FROM kept k WHERE k.fid = f.id AND role = 'writer'), []) AS writers_names,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM kept k WHERE k.fid = f.id AND role = 'actor')), []) AS actors,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM kept k WHERE k.fid = f.id AND role = 'writer')), []) AS writers,
  coalesce((SELECT list(x ORDER BY x.id NULLS FIRST, x.full_name NULLS FIRST) FROM (SELECT DISTINCT {'id': pid, 'full_name': full_name} AS x FROM kept k WHERE k.fid = f.id AND role = 'director')), []) AS directors
FROM film_work f WHERE f.id IN (SELECT fid FROM kept)
