"""Models trained on the stored history, for developing indicators beyond the published scores."""
