"""DataFrame-to-DataFrame operators over graphs and tabular entities."""
