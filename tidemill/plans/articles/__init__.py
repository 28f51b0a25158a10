"""Vector and keyword search over a collection of scientific articles and trials."""
