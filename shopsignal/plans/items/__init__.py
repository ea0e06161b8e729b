"""Most-viewed item rankings and their trends over time."""
