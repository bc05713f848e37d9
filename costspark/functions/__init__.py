"""Column expressions shared by the operators: text, numbers, money and labels."""
