"""Shared relational operators: de-duplication, lookups, ranking, presence flags,
frequent itemsets and regression forests."""
