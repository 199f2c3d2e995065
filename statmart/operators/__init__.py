"""Generic DataFrame-to-DataFrame operators that take column names as arguments and are not tied to any table."""
