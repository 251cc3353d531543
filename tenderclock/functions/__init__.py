"""Column expressions shared by the operators: clocks, numbers, labels, text."""
