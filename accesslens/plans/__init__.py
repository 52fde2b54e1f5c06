"""End-to-end jobs: the stored log table, saved reports, and one job per question."""
