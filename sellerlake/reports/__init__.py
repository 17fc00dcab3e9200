"""One transform per marketplace report, parsing raw cells into typed rows with a validation result.

Transforms do not write tables. :mod:`sellerlake.plans.loader` runs them against a warehouse.
"""
