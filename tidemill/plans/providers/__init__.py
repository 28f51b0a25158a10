"""Extracts and profiles of the wide health provider report and other warehouse tables."""
