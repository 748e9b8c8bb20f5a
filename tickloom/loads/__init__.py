"""Batch jobs that write decoded ticks into the warehouse and maintain its tables."""
