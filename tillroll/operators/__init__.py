"""DataFrame-to-DataFrame operators: cleaning, dimensions, facts, checks and reports."""
