"""The report, audit and export jobs, one function per job."""
