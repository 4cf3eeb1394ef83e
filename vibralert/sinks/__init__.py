"""Outputs: destination tables, the dashboard topic and outbound delivery."""
