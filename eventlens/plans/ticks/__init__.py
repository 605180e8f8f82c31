"""Counter ticks: windowed counts, stream partitioning and archiving."""
