"""Reports, audits, jobs, streams and models for daily Facebook and Google advertising metrics."""

from adlens.session import build_session
from adlens.sources.tables import SchemaError, date_range
from adlens.views import register_sql, register_stored

__all__ = [
    "SchemaError",
    "build_session",
    "date_range",
    "register_sql",
    "register_stored",
]
