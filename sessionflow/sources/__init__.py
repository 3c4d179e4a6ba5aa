"""Table readers, message sources and day-partitioned sinks."""
