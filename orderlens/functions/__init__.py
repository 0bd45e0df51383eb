"""Column expressions shared by the operators: dates, money and labels."""
