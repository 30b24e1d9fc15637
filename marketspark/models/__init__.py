"""Regime models, their stored artifacts and the registry that resolves the serving version."""
