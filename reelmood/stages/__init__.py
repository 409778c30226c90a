"""Spark ML stages for cleaning, features and classification, and the models built from them."""
