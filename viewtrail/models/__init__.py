"""Batch scoring with the retrieval, click and item similarity models."""
