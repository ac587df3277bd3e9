"""Audit and access review jobs."""
