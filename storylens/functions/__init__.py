"""Column expressions shared by the operators (all JVM-side built-ins)."""

from storylens.functions.columns import (age_hours, authority_domain, is_incomplete, is_weekend,
                                         hour_posted, missing_fields, null_percent, or_na,
                                         posted_at, posted_date, rounded_mean, story_type,
                                         strict_domain)

__all__ = [
    "age_hours", "authority_domain", "is_incomplete", "is_weekend", "hour_posted",
    "missing_fields", "null_percent", "or_na", "posted_at", "posted_date", "rounded_mean",
    "story_type", "strict_domain",
]
