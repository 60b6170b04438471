"""Column expressions shared by the operators: account resolution, policy JSON, labels."""
