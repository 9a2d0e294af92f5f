"""Job entry points that read input directories, write tables, models and reports, and return the main result."""
