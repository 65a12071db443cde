"""Sources and sinks: raw tables, zip landing, CSV scans, gold-table writers."""
