"""Column expressions: text, time, JSON, markup, links, vectors and routing patterns."""
