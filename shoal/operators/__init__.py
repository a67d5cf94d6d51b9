"""DataFrame-in, DataFrame-out building blocks: quality checks, table changes, entity resolution,
ordered rules and graph patterns."""
