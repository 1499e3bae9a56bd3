"""Sources and sinks: declared schemas, landing readers, the table store."""
