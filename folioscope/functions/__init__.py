"""Column expressions: amount and date parsing, label tests, money measures."""
