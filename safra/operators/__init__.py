"""DataFrame operators: cleaning, filters, aggregates, trends, distributions, rankings, warehouse, pages."""
