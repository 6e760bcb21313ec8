"""Sources and sinks: declared schemas, table readers, CSV scans and writers."""
