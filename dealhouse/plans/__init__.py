"""Scheduled jobs: extraction, warehouse refresh and history maintenance."""
