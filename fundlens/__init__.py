"""fundlens: Spark analytics for an employee medical-insurance fund.

Every analysis is a function from DataFrames to a DataFrame. Nothing here opens a
path, creates a session or collects rows, except the readers and writers in
``fundlens.sources`` and the folder-level jobs in ``fundlens.jobs``.
"""

__version__ = "0.1.0"
