"""Readers and writers: raw extracts, the partitioned master, exports."""
