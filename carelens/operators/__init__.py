"""General DataFrame operators: profiling, audits, joins and ranking."""
