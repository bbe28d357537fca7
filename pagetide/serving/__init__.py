"""The users and pages serving tables, and the lookups and reports served from stored tables."""
