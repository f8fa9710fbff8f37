"""Jobs that read an input folder and publish tables to a store. Each is safe to interrupt and rerun at any time."""
