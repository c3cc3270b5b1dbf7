"""Restartable jobs that process batches of messages and persist the results as tables."""
