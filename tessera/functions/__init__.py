"""Column expressions: header rules, date parsing, strict casts, collation."""
