"""Readers and writers for the data formats used by robots, gateways and historians."""
