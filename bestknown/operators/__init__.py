"""DataFrame-to-DataFrame operators: cleaning, records, periods, keys, comparisons and statistics."""
