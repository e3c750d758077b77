"""Column expressions shared by the operators: strict parsing, wire text and seeded draws."""
