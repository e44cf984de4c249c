"""DataFrame-to-DataFrame operators over the typed action log."""
