-- One document per person; existing films per declared role, sorted by id.
WITH c AS (
  SELECT DISTINCT l.person_id, l.role, f.id, f.title, f.rating
  FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer', 'director')
)
SELECT p.id, p.full_name,
  {'actor': coalesce((SELECT list({'id': id, 'title': title, 'imdb_rating': rating} ORDER BY id) FROM c WHERE c.person_id = p.id AND role = 'actor'), []),
   'writer': coalesce((SELECT list({'id': id, 'title': title, 'imdb_rating': rating} ORDER BY id) FROM c WHERE c.person_id = p.id AND role = 'writer'), []),
   'director': coalesce((SELECT list({'id': id, 'title': title, 'imdb_rating': rating} ORDER BY id) FROM c WHERE c.person_id = p.id AND role = 'director'), [])} AS films
FROM person p
