"""Column expressions: rule tables, payload fields and day predicates."""
