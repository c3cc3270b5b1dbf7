"""Data sources and sinks: input tables, object stores, output tables and scratch space."""
