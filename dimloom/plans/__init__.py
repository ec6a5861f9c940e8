"""Multi-step plans: extract history, refresh, resume and incremental upsert."""
