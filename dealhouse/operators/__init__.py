"""Generic DataFrame operators for keyed, changing data, with no CRM-specific logic."""
