"""Generic DataFrame operators, independent of the business tables."""
