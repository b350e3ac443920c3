-- Logged requests no search contract can answer, with the reasons.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT request_id, reasons FROM (
  SELECT request_id, list_filter([
    CASE WHEN fuzziness IS NOT NULL AND fuzziness NOT IN ('AUTO', '0', '1', '2') THEN 'fuzziness' END,
    CASE WHEN kind IS NULL OR kind NOT IN ('match_all', 'term', 'match', 'multi_match', 'query_string', 'nested', 'terms_facet', 'sorted_page') THEN 'kind' END,
    CASE WHEN kind IN ('term', 'match', 'multi_match', 'query_string', 'nested') AND coalesce(trim(query) = '', true) THEN 'query' END,
    CASE WHEN kind = 'sorted_page' AND coalesce(sort NOT IN ('imdb_rating:desc', 'title.raw:asc'), true) THEN 'sort' END,
    CASE WHEN target IS NULL OR target NOT IN ('movies', 'persons', 'genres') THEN 'target' END
  ], lambda x: x IS NOT NULL) AS reasons FROM r
) WHERE len(reasons) > 0
