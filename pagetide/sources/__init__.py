"""Data sources and sinks: input folders, the topic, keyed tables and exports."""
