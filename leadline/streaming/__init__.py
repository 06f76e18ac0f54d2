"""Structured Streaming jobs that incrementally update tables from tracker data.

Changes can arrive months late and must not be dropped, so the jobs use no watermark. Per-change
history is stored in Parquet tables partitioned by month, which avoids unbounded streaming state.
"""

from leadline.streaming.activity import EditBursts, StuckAlerts
from leadline.streaming.durations import SalesEfficiency, StatusDays
from leadline.streaming.job import StreamJob
from leadline.streaming.landing import ChangelogIngest, DailyTransitions
from leadline.streaming.latest import CurrentStatus, IssueVersions
from leadline.streaming.reviews import ReviewToDone

__all__ = [
    "ChangelogIngest",
    "CurrentStatus",
    "DailyTransitions",
    "EditBursts",
    "IssueVersions",
    "ReviewToDone",
    "SalesEfficiency",
    "StatusDays",
    "StreamJob",
    "StuckAlerts",
]
