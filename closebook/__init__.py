"""Spark jobs for the daily close of a digital-asset trading firm.

``functions`` contains column expressions and ``operators`` generic DataFrame transformations.
``plans`` composes them into reports, reading from ``sources``. ``jobs`` and ``streaming`` run the
plans and write the results to ``sinks``.
"""

__version__ = "0.1.0"
