"""Reports on calls, model traffic and published quotes."""
