"""Data sources: API response pages, typed tables, archived extracts and databases."""
