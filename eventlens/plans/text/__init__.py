"""Text processing: word counts, line lengths and integer parsing."""
