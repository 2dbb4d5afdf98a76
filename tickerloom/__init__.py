"""A Spark data warehouse for company financial statements, financial ratios and daily prices.

The package is organized in layers, each built on the preceding ones:

- ``functions``: column expressions for text, numbers, dates and JSON.
- ``operators``: DataFrame transformations that process all companies at once.
- ``sources`` and ``warehouse``: input feeds and table storage.
- ``plans``, ``streaming`` and ``models``: schedulable jobs.
- ``queries`` and ``cli``: reports, trial (dry) runs and the command-line interface.
"""

__version__ = "0.1.0"
