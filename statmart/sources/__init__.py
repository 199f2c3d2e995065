"""Reading raw tables and seeds, and storing results."""
