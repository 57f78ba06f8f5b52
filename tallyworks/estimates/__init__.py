"""Estimates and models: sketches, a quick count, municipal profiles and runoff forecasts."""
