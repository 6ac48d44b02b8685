"""Column functions: amount conversion, timestamp parsing and value sanitising."""

from ledgerscore.functions.amounts import to_token_units
from ledgerscore.functions.cleaning import clip, sanitize
from ledgerscore.functions.timestamps import epoch_to_ts, parse_text_ts, seconds_between

__all__ = ["to_token_units", "clip", "sanitize", "epoch_to_ts", "parse_text_ts", "seconds_between"]
