"""DataFrame operators: lines, store cells, totals, statistics and sketches."""
