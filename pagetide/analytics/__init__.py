"""Exact and approximate analytics on domains, creators and titles in the event archive."""
