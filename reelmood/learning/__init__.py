"""Classifiers, model selection and ensembles over distributed feature tables."""
