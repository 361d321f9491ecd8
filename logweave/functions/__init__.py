"""Column expressions: parsing, typing and classifying single values."""
