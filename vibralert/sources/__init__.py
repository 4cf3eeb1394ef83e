"""Inputs: stored tables, message streams and the maintenance system."""
