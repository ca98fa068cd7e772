"""DataFrame-to-DataFrame operators shared by the shop's jobs."""
