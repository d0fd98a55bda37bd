"""Cost and workforce reports across all three bill types."""
