"""Generic DataFrame operators that are independent of the call schema and take column names as arguments."""
