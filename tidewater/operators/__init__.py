"""DataFrame-to-DataFrame operators: records, filters, joins, aggregates, top-k, set operations, layout."""
