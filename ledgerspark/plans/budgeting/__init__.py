"""Budgeting jobs."""
