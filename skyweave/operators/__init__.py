"""Generic DataFrame operators that take column names and tolerate heavy key skew."""
