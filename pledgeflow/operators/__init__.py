"""DataFrame -> DataFrame operators over campaign tables."""
