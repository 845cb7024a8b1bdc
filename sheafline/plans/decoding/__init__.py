"""Decode raw files, envelopes and XML bodies into typed rows."""
