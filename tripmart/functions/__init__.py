"""Scalar and aggregate Column expressions shared by the operators."""
