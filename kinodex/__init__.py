"""kinodex: film-catalogue documents, sync and search as Spark jobs.

The package turns five normalized catalogue tables (films, persons, genres
and the two link tables) into nested search documents, validates them into
typed targets with quarantine ledgers, keeps the targets current from a
change feed (batch or Structured Streaming), and answers search requests
(BM25, fuzzy, nested, facets) with DataFrame operations.
"""

__all__ = ["session"]
