"""Column expressions for text, dates and exactly rounded ratios."""
