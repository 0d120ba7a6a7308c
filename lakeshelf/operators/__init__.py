"""DataFrame -> DataFrame operators: row changes, merges, de-duplication."""
