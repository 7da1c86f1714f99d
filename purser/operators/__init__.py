"""Generic DataFrame operators, parameterised by column name and not tied to the passenger data."""
