"""Scheduled batch jobs for loading data, rebuilding tables and reporting."""
