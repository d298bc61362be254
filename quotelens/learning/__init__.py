"""MLlib models trained on call and quote data."""
