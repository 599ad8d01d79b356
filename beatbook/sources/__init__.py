"""Source table schemas and readers for file exports and catalog tables."""
