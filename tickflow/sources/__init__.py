"""Readers for tick tables, landed files and Kafka topics, always with declared schemas."""
