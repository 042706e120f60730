"""Batch jobs that validate their input, publish tables to an output folder and log the results."""
