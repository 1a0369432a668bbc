"""Reports on recipes, order customizations and ingredient usage."""
