"""Validation and manifests for files uploaded by partners."""
