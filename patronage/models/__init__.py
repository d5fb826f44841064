"""Churn prediction models.

All models take rows of ``customer_id``, a 0/1 ``label`` and a ``features`` array, as prepared by
:mod:`patronage.models.data`. Training rows stay on the executors; only fixed-size sums and parameters reach the driver.
"""
