"""Sources and sinks: the event store export, the message topic, binary
dumps, SQL tables over JDBC and Parquet folders."""
