"""Tables maintained incrementally by batch runs, which rewrite only the data affected by new rows.

Every step is an atomic, idempotent upsert, so an interrupted run can safely be retried.
"""
