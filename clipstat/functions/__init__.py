"""Column -> Column building blocks. All are native Spark expressions."""

from clipstat.functions.counts import coerce_count, count_text_kind
from clipstat.functions.engagement import coverage_shares, engagement_rate
from clipstat.functions.genres import (
    CORRECTED_RULES,
    GENRE_RULES,
    classify_genre,
    genre_rule_index,
)
from clipstat.functions.paths import is_json_name, year_from_path
from clipstat.functions.tags import join_tags, normalize_tags
from clipstat.functions.text import build_search_text, normalize_text
from clipstat.functions.timestamps import parse_published_at

__all__ = [
    "CORRECTED_RULES", "GENRE_RULES", "build_search_text", "classify_genre",
    "coerce_count", "count_text_kind", "coverage_shares", "engagement_rate",
    "genre_rule_index", "is_json_name", "join_tags", "normalize_tags",
    "normalize_text", "parse_published_at", "year_from_path",
]
