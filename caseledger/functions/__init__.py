"""Column expressions shared by the operators: date parsing, academic periods, labels."""
