"""Column-level building blocks: money, calendar, ids, joins and quantiles."""
