"""Data quality checks, load audits and quarantine rules."""
