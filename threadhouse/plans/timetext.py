"""Parsing of day-first time text, for tables that store times as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_time
from ..session import use_utc


def parse_time_text(texts: DataFrame, text_col: str = "time_text") -> DataFrame:
    """``submission_id`` and the text read back as a UTC timestamp (24-hour clock)."""
    use_utc(texts.sparkSession)
    return texts.select("submission_id", parse_time(F.col(text_col)).alias("time"))
