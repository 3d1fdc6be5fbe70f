"""The single steps that an analyst runs by hand, one operator on one table at a time.

The jobs run many such steps in one pass and report counts. These show the rows behind a count, or
try one repair before it goes into a job. Each takes a session and the folder of input tables, and
the ``*_SQL`` constant above it states its result, as :mod:`rollbook.definitions` describes.
"""
