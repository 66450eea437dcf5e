"""A loan-application warehouse on Spark: validated loads, versioned history, marts and reports."""

__version__ = "0.1.0"
