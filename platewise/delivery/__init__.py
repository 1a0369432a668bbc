"""Reports on runners, pickups, trips and ratings."""
