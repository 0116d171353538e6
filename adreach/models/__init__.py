"""Baselines and regressors of log reach."""
