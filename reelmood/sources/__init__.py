"""Reading input tables and files, and publishing results."""
