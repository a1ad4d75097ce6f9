"""Operators for preparing language-model training text: near-duplicate and repeated-passage
removal, quality and language models, mixing, sharding and packing."""

from tidewater.streaming.runtime import ship_by_value

ship_by_value()  # Python workers then need no copy of the package
