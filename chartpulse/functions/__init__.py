"""Column expressions built from Spark's own functions."""

from chartpulse.functions.bands import percent_text, potential_band
from chartpulse.functions.text import clean_title, has_text, unicode_trim
from chartpulse.functions.times import channel_age_days, parse_utc_text, whole_days_until

__all__ = ["clean_title", "has_text", "unicode_trim", "channel_age_days", "parse_utc_text",
           "whole_days_until", "potential_band", "percent_text"]
