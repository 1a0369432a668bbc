"""Reports on the restaurant's purchases and its loyalty programme."""
