"""API-style nested and paginated lookups over customers, orders and parts."""
