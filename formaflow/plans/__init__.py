"""Business plans: the domain tables, jobs and reports built from operators."""
