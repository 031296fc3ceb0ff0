"""DataFrame-to-DataFrame operators: shops, events, reports, rankings, checks, merges."""
