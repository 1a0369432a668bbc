"""Cleaning and auditing of the raw tables."""
