"""Reading and writing: flat-file contracts, extracts with manifests, and versioned table stores."""
