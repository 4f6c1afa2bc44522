"""Product analytics for a job marketplace, built as Spark jobs over a single user event log."""

__version__ = "0.1.0"
