"""Maps from strings that travel in the plan and are searched by hash."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


class LiteralMap:
    """A map from strings as a column literal; a lookup takes the same time whatever its size.

    Spark searches a map literal entry by entry, so the entries lie in as many
    buckets as there are entries, by a checksum of the key.  The literal is sent with every task: use it for
    lexicons and vocabularies, not for tables that grow with the data.
    """

    def __init__(self, entries: Mapping[str, object], value_type: str):
        self._size = max(1, min(len(entries), 1 << 14))
        buckets: list[dict[str, object]] = [{} for _ in range(self._size)]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % self._size][key] = value
        # a foldable expression, which the optimizer evaluates once
        self._buckets = F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The key's value; null if there is none."""
        return F.try_element_at(F.get(self._buckets, F.crc32(key.cast("binary")) % self._size), key)
