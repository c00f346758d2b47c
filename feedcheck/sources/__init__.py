"""Sources and sinks: landing-zone tables, raw files, JDBC and versioned tables."""
