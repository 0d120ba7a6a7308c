"""Named jobs over the bookstore tables, each a function of (spark, tables_dir)."""
