"""Column expressions.  All of them compile to JVM-side Catalyst expressions; none calls Python per row."""

from railbands.functions.bands import band_count, drop_repeated, nudge_repeated
from railbands.functions.keyed import keyed_hash, keyed_uniform
from railbands.functions.parsing import is_number, parse_wallclock, truncate_to_int
from railbands.functions.text import value_text

__all__ = [
    "band_count",
    "drop_repeated",
    "is_number",
    "keyed_hash",
    "keyed_uniform",
    "nudge_repeated",
    "parse_wallclock",
    "truncate_to_int",
    "value_text",
]
