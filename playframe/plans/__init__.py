"""Jobs: compositions of operators that read the football tables and return results."""
