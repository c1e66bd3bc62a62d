"""Reading keyed logs and JSON record files, and writing keyed sinks."""
