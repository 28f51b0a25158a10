"""Text corpora for retrieval: their sources, chunks, embeddings and TF-IDF weights."""
