"""DataFrame -> DataFrame operators for the feed and order jobs."""
