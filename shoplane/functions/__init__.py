"""Column expressions shared by the operators: parsing, matching and id numbering."""
