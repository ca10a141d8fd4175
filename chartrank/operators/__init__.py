"""DataFrame-to-DataFrame operators that the jobs are built from."""
