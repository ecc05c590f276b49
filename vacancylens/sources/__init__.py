"""I/O for the postings API, the landing folder, CSV extracts and stored tables."""
