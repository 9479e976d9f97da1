"""DataFrame-to-DataFrame operators over the logistics tables."""
