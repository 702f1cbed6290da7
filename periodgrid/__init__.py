"""periodgrid: daily budget, actual and prior-year reporting on Spark."""

from periodgrid.config import ReportRun

__all__ = ["ReportRun"]
