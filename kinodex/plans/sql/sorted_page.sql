-- Pages of the loaded movies in an exact order, per logged sorted_page request.
WITH c AS (
  SELECT l.film_work_id AS fid, l.role, p.id AS pid, p.full_name
  FROM person_film_work l LEFT JOIN person p ON p.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
),
g AS (
  SELECT DISTINCT l.film_work_id AS fid, gg.id AS gid, gg.name
  FROM genre_film_work l JOIN genre gg ON gg.id = l.genre_id
),
docs AS (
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
),
movies AS (
  SELECT * FROM docs
  WHERE imdb_rating IS NOT NULL AND title IS NOT NULL AND coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
    AND len(list_filter(genres, lambda x: x.id IS NULL OR x.name IS NULL)) = 0
    AND len(list_filter(actors, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
    AND len(list_filter(writers, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
    AND len(list_filter(directors, lambda x: x.id IS NULL OR x.full_name IS NULL)) = 0
),
reqs AS (
  SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM search_requests)
  WHERE kind IN ('match_all', 'term', 'match', 'multi_match', 'query_string', 'nested', 'terms_facet', 'sorted_page')
    AND target IN ('movies', 'persons', 'genres')
    AND (fuzziness IS NULL OR fuzziness IN ('AUTO', '0', '1', '2'))
    AND NOT (kind IN ('term', 'match', 'multi_match', 'query_string', 'nested') AND coalesce(trim(query) = '', true))
    AND NOT (kind = 'sorted_page' AND coalesce(sort NOT IN ('imdb_rating:desc', 'title.raw:asc'), true))
),
ranked AS (
  SELECT 'imdb_rating:desc' AS sort, id, row_number() OVER (ORDER BY imdb_rating DESC, id ASC) AS rank FROM movies
  UNION ALL SELECT 'title.raw:asc', id, row_number() OVER (ORDER BY title ASC, id ASC) FROM movies
)
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k.id FROM reqs r JOIN ranked k ON k.sort = r.sort
WHERE r.kind = 'sorted_page' AND r.target = 'movies'
  AND k.rank > coalesce(r.page_offset, 0) AND k.rank <= coalesce(r.page_offset, 0) + coalesce(r.page_size, 10)
