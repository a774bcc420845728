"""Column expressions shared by batch and streaming jobs."""

from rillet.functions.barrier import once
from rillet.functions.tokens import split_tokens
from rillet.functions.ipv4 import ipv4_to_number, number_to_dotted, with_ip_number
from rillet.functions.jsonlog import parse_clientip, with_clientip
from rillet.functions.text import decode_body
from rillet.functions.time import tick_start

__all__ = [
    "once", "split_tokens", "ipv4_to_number", "number_to_dotted", "with_ip_number", "parse_clientip",
    "with_clientip", "decode_body", "tick_start",
]
