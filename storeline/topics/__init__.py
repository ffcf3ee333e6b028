"""Kafka record decoding, schema tracking, and the shop tables replicated through topics."""
