"""Structured Streaming versions of the reports, for actions that keep arriving."""
