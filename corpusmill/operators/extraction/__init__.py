"""Key phrase, entity and event extraction from text."""
