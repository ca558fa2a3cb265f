"""DataFrame-to-DataFrame operators: row changes and merges, change feeds, ranks, quality rules."""
