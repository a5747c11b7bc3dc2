"""Batch jobs that combine sources and operators, write the output and report results."""
