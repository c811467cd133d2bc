"""DataFrame operators: cleaning, quality checks, dimensions, facts, reports, monitoring."""
