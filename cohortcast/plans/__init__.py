"""End-to-end reports and jobs, and the folder-level query catalog."""
