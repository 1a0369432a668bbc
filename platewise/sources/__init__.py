"""Input tables, persisted tables and the shared scratch directory."""
