"""Sources and sinks: typed table reads, the request log, JSON export."""
