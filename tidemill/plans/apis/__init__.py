"""Catalogues of HTTP endpoints extracted from API specifications and saved request collections."""
