"""Sources and sinks: tables addressed by path, CSV export files and export lines."""
