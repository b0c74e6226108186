"""DataFrame-to-DataFrame operators that the jobs and reports are built from."""
