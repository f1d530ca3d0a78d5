"""Build and maintain the warehouse tables: the verification detail and the master call sheet."""
