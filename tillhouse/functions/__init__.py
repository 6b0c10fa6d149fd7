"""Column expressions for parsing raw text, exact monetary arithmetic and calendar fields."""
