"""DataFrame-to-DataFrame operators of the news analytics jobs."""
