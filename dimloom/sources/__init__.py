"""Sources and sinks: table scans, JDBC, text files and versioned snapshots."""
