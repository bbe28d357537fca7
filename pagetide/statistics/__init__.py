"""Hourly and six-hour statistics: pages per domain, bot-created pages and top creators."""
