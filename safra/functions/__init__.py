"""Column expressions used by the operators: prices, units, dates, names, money, regions, page structure."""
