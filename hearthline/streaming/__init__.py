"""Structured Streaming jobs: continuous feed staging and live office revenue."""
