"""Call log processing and call-to-sale attribution."""
