"""Schemas, typed readers, versioned tables and exports."""
