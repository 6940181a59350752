"""Data quality checks and profiling for raw feeds and warehouse tables."""
