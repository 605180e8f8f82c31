"""Generic DataFrame transformations that are independent of any particular table.

Stateful operators, whose result depends on earlier rows, take a ``state``. Omit it to process the
input as a complete table. In a streaming job, pass the micro-batch's state and the same code
resumes from the previous batch.
"""
