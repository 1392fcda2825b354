"""Structured Streaming jobs over the message topic.

Every job takes a streaming DataFrame of envelopes (``sources.topic_stream``)
and a job folder on shared storage holding its checkpoints and outputs, so a
restart resumes where the last committed micro-batch ended.
"""
