"""DataFrame operators: records, joins, aggregates and orderings."""
