"""Search documents and their facets."""
