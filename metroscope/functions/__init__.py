"""Column expressions shared by the jobs.  All run inside Spark's codegen."""
