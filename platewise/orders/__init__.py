"""Reports on pizza order volumes and revenue."""
