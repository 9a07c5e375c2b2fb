"""Domain-independent DataFrame operators: joins, ordering, text search, graphs, clustering."""
