"""Structured Streaming jobs over the topic.

Every function takes a streaming DataFrame with the Kafka source's columns
(``key, value, topic, partition, offset, timestamp, timestampType``), such
as :func:`clickflow.sources.topic.read_topic_stream` returns, plus a sink
folder and a checkpoint folder, and starts a query.  Progress and state live
in the checkpoint, so a stopped query resumes where it stopped.
"""
