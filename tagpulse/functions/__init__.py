"""Column expressions shared by all operators. Each returns a ``Column``."""

from tagpulse.functions.keys import (
    ascii_lower,
    decode_graph_term,
    folded_key,
    graph_term,
    key_from_parts,
    request_tokens,
    seed_key,
    tag_key,
    terms,
    trim_ws,
)
from tagpulse.functions.times import format_log_time, latency_ms, parse_log_time

__all__ = [
    "ascii_lower",
    "decode_graph_term",
    "folded_key",
    "format_log_time",
    "graph_term",
    "key_from_parts",
    "latency_ms",
    "parse_log_time",
    "request_tokens",
    "seed_key",
    "tag_key",
    "terms",
    "trim_ws",
]
