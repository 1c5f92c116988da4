"""Batch jobs: each combines operators, writes its outputs and returns a `JobResult`."""
