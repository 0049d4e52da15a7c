"""Reusable DataFrame operators: de-duplication, joins and ranking."""
