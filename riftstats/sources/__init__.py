"""Table reading, the page archive and versioned storage."""
