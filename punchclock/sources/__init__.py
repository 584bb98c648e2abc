"""Sources and sinks: staged tables, delivered files and the versioned table store."""
