"""Jobs composed from the operators, each reading a folder of tables."""
