"""DataFrame -> DataFrame operators: normalization, routing, bars, indicators, joins, analytics."""
