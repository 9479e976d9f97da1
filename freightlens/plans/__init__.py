"""Jobs that read a dataset folder and run operators over its tables."""
