"""Generic DataFrame operators, independent of the complaints domain."""
