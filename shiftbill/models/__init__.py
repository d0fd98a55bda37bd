"""Deterministic forecasting, estimation and scoring models trained on worked hours and rate cards."""
