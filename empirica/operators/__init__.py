"""Reusable DataFrame -> DataFrame operators of the finance jobs."""
