"""Reports for call centre and field sales managers."""
