-- Genres failing the contract: NULL name or a non-canonical id.
SELECT id, list_sort(list_filter([CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) THEN 'id' END,
                                  CASE WHEN name IS NULL THEN 'name' END], lambda x: x IS NOT NULL)) AS errors
FROM genre WHERE name IS NULL OR NOT coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
