"""Tests for the training-data operators. All text they generate, including low-quality samples, is synthetic."""
