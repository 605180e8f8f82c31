"""Streaming job execution: run folders, triggers, state management, watermarks and restarts."""
