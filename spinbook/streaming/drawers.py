"""An order store on Spark's keyed state that buckets the orders of nearby book IDs into shared entries."""

from __future__ import annotations

import json

from pyspark.sql.streaming.stateful_processor import MapState

ORDER_BUCKET_KEY = "is_shared boolean, owner bigint, stem string"
ORDER_BUCKET_SCHEMA = "orders string"
# Number of book IDs a bucket spans. Each shard holds only a subset of them.
BOOKS_PER_BUCKET = 4096
# A bucket is permanently closed to new prefixes if one arrives after either limit is reached.
MAX_BUCKET_PREFIXES = 64
MAX_BUCKET_CHARS = 16_384
# Maximum number of buckets cached in memory.
MAX_CACHED_BUCKETS = 256


class BucketedOrderStore:
    """Serialized orders keyed by book and order ID prefix. Use within one batch; exiting the ``with`` block flushes.

    Most books have a few small payloads, each of which would cost two state store calls. To reduce calls, prefixes
    from nearby books that end in the same two characters share a *bucket*. Once it is closed, new prefixes get
    dedicated overflow entries. A lookup therefore takes at most two reads, regardless of book depth.
    """

    def __init__(self, state: MapState) -> None:
        self._state = state
        self._held: dict[tuple, dict] = {}
        self._changed: set[tuple] = set()

    def __enter__(self) -> BucketedOrderStore:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if not exc_type:
            self._save()

    def get(self, book_id: int, prefix: str) -> str:
        """Return the stored payload, or an empty string if there is none."""
        _, bucket, entry_key = self._find(book_id, prefix)
        if entry_key in bucket["texts"] or not bucket["is_closed"]:
            return bucket["texts"].get(entry_key, "")
        return (self._state.getValue((False, book_id, prefix)) or [""])[0]

    def put(self, book_id: int, prefix: str, payload: str) -> None:
        """Upsert a payload, which must differ from the current one. An empty payload deletes the entry."""
        bucket_key, bucket, entry_key = self._find(book_id, prefix)
        payloads = bucket["texts"]
        if entry_key not in payloads and not bucket["is_closed"]:
            bucket["is_closed"] = (
                len(payloads) >= MAX_BUCKET_PREFIXES
                or sum(map(len, payloads.values())) >= MAX_BUCKET_CHARS
            )
            self._changed.add(bucket_key)
        if entry_key in payloads or not bucket["is_closed"]:
            self._changed.add(bucket_key)
            if payload:
                payloads[entry_key] = payload
            else:
                del payloads[entry_key]
        elif payload:
            self._state.updateValue((False, book_id, prefix), (payload,))
        else:
            self._state.removeKey((False, book_id, prefix))

    def _find(self, book_id: int, prefix: str) -> tuple[tuple, dict, str]:
        """Return the bucket key, bucket and entry key for a prefix. Expects books to be accessed in ID order."""
        bucket_key = (True, book_id // BOOKS_PER_BUCKET, prefix[-2:])
        if bucket_key not in self._held:
            if (
                len(self._held) == MAX_CACHED_BUCKETS
                or next(iter(self._held), bucket_key)[1] != bucket_key[1]
            ):
                self._save()
            stored = self._state.getValue(bucket_key)
            self._held[bucket_key] = (
                json.loads(stored[0]) if stored else {"is_closed": False, "texts": {}}
            )
        return bucket_key, self._held[bucket_key], f"{book_id} {prefix}"

    def _save(self) -> None:
        for bucket_key in self._changed:
            self._state.updateValue(bucket_key, (json.dumps(self._held[bucket_key]),))
        self._held, self._changed = {}, set()
