"""History tables, point-in-time queries and change metrics for clients, job categories and applications."""
