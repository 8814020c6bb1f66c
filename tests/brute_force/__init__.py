"""Row-by-row reference implementations of the jobs in pure Python, sharing no code with the library."""
