"""Full-text search: a table-backed inverted index, BM25 ranking, term expansion and facets."""
