"""Analysis jobs.  Each function takes DataFrames (and parameters) and returns
a DataFrame; readers and writers live in ``forkcast.jobs`` and
``forkcast.sources``."""
