"""Fraud models: fitting, tuning, storing and scoring."""
