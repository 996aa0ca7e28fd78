"""Word embedding training, lookup and similarity search."""
