"""Multi-step jobs, from file ingestion to export. Each can be restarted after an interruption."""
