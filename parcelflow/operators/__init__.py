"""Generic DataFrame operators: typing, rules and flags, profiling, enrichment, dedup, upserts."""
