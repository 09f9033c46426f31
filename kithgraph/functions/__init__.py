"""Column expressions shared by the operators: text fields, numbers and UTC time."""
