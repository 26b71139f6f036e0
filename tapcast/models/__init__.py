"""Fit, save and score per-site models for all sites at once."""
