"""DataFrame operators: row transforms, aggregates, reports, quarantines, joins and sketches."""
