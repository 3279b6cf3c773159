"""Streaming jobs that update tables as new source files arrive.

Late data must always be counted, and dates in the histories can be off by years, so none of these
jobs uses a watermark. Results do not depend on batch boundaries or arrival order. Each job
checkpoints to its own folder; restarting with the same folder resumes the job with the cohort from
its first run.
"""
