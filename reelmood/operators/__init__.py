"""Reusable DataFrame transformations: cleaning, features, embeddings and splits."""
