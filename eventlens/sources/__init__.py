"""Readers for stored tables, text files, topics and replays."""
