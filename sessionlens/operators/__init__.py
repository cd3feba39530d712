"""DataFrame-to-DataFrame operators: catalog, browsing, analytics, memory."""
