"""DataFrame operators: ledger parsing, quality flags, joins, aggregates, ranking, keys."""
