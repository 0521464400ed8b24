"""Sources and sinks: landed tables, typed text feeds and the snapshot store."""
