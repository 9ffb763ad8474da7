"""Readers and writers: the message feed, the history exports and the
connector sinks (Kafka, MongoDB, Cassandra, console)."""
