"""Storage for warehouse tables, job progress and shared scratch data."""
