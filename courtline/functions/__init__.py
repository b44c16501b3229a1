"""Column expressions: text cleaning, dates, matchups, ids and alias lookups."""
