"""A ``query(spark, folder)`` entry point for every job and report, configured for the January 2024 close.

Each function reads the input tables from ``folder``, runs the production job (with a new temporary store if it
writes output) and returns a flat result. The functions also serve as usage examples; production runs call the jobs
with their own run times and store. ``sql/`` contains independent reference implementations used by the tests.
"""
