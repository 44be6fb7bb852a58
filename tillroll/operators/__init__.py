"""Generic DataFrame operators that take column names as arguments and contain no retail-specific logic."""
