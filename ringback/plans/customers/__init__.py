"""Customer entity resolution across phone formats and name variants."""
