"""Sources and sinks: table reads, feeds, topic publishing, outboxes."""
