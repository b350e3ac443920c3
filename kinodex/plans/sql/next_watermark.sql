-- Window of a first pass (no stored watermark) and the watermark to store.
SELECT CAST(NULL AS TIMESTAMPTZ) AS window_start,
  greatest((SELECT max(modified) FROM film_work), (SELECT max(modified) FROM person), (SELECT max(modified) FROM genre)) AS watermark
