"""Multi-step plans: stored layers, the dashboard's refit, the incremental merge."""
