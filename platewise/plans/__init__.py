"""Batch jobs that publish and maintain tables."""
