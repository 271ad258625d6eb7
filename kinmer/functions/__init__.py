"""Scalar column functions that compute one output value per input row."""
