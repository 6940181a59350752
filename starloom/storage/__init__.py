"""Storage layer: warehouse tables, checkpoints and exports."""
