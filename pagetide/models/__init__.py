"""Models trained on the event archive: bot detection, creator clustering and forecasting."""
