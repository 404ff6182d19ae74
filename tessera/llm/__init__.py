"""Operators for preparing language-model training data: cleaning, deduplicating,
scoring, mixing and packing documents, and searching their embeddings."""
