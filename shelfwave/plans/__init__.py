"""Batch jobs that run against a warehouse.

Stages exchange data only through persisted tables. A failed stage raises, which stops
downstream stages. Each stage can be rerun or run independently from the persisted data.
"""
