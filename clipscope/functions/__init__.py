"""Column expressions: dates, text cleaning and tokens, stance and sentiment."""
