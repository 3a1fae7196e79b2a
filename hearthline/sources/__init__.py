"""Sources and sinks: the raw feed, table folders and published snapshots."""
