"""Sources and sinks: the drop folder, Landing, and the versioned table store."""
