"""DataFrame-to-DataFrame operators: validation, keys, joins, enrichment and summaries."""
