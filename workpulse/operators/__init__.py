"""DataFrame-to-DataFrame operators: windows, joins, aggregates, intervals."""
