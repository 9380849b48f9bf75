"""Multi-stage plans: the study, its written stages and incremental loads."""
