"""Generic DataFrame operators that take columns as parameters, independent of the sheet schema."""
