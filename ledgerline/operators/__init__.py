"""Generic DataFrame operators, independent of the sales model."""
