"""Sources and sinks: warehouse tables, CSV export lines, the versioned star store."""
