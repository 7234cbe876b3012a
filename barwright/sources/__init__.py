"""Data sources and sinks: topics, tables and replays."""
