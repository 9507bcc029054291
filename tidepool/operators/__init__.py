"""DataFrame-in, DataFrame-out operators: relational, ordered/running, windows, patterns, graphs."""
