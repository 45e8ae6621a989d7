"""Batch jobs that write to an output directory. Each can be safely interrupted and rerun."""
