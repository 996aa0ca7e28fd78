"""Text cleaning and word frequency operators."""
