"""Structured Streaming jobs. Each resumes from its checkpoint when rerun with the same output directory."""

from tillbook.streaming.alerts import (
    stream_anomaly_split,
    stream_promo_breaches,
    stream_silent_shops,
)
from tillbook.streaming.drop_folder import stream_sales_files, watch_sales_folder
from tillbook.streaming.turnover import stream_daily_turnover, stream_weekly_close

__all__ = [
    "stream_anomaly_split",
    "stream_daily_turnover",
    "stream_promo_breaches",
    "stream_sales_files",
    "stream_silent_shops",
    "stream_weekly_close",
    "watch_sales_folder",
]
