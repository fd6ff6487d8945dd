"""Recommendation models: training, persistence and inference."""
