"""Build a star schema of rollups from wide tables of counts with Apache Spark."""

from starmart.cases import CASE_STAR
from starmart.errors import InputError, PublishError
from starmart.session import build_session
from starmart.spec import DAILY, MONTHLY, YEARLY, AreaLevel, StarSpec, TimeGrain

__all__ = [
    "CASE_STAR",
    "DAILY",
    "MONTHLY",
    "YEARLY",
    "AreaLevel",
    "InputError",
    "PublishError",
    "StarSpec",
    "TimeGrain",
    "build_session",
]
