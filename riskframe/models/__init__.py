"""Boosted-tree models on MLlib: feature vectors, early stopping, persistence and ensembles."""
