"""Delivery analytics for issue-tracker data on Apache Spark."""

from leadline.settings import LoadRule, Settings, Workflow
from leadline.sources.database import Database
from leadline.sources.folder import Folder
from leadline.sources.tracker import Tracker

__all__ = ["Database", "Folder", "LoadRule", "Settings", "Tracker", "Workflow"]
