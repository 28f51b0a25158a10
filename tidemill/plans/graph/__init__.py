"""Queries over a property graph of persons, drinks and medical concept groups."""
