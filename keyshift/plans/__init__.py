"""Whole jobs built from the operators: copy, transform, recover, delete, validate requests."""

from keyshift.plans.job import CopyJob, JobResult, run_job, stage

__all__ = ["CopyJob", "JobResult", "run_job", "stage"]
