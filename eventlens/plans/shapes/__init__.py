"""Rule-based shape pattern matching on conveyor items."""
