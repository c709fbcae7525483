"""Structured Streaming jobs over the message topics.

Every job reads a topic with the fixed Kafka envelope schema, checkpoints its
progress, and writes each micro-batch to a folder named for its batch id
(overwritten on retry), so a retried or restarted batch neither duplicates
nor drops output.
"""
