"""A map backed by Spark's keyed state that buckets adjacent book IDs into one state entry."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql.streaming.stateful_processor import MapState

BUCKET_KEY_SCHEMA = "shelf bigint"
BUCKET_VALUE_SCHEMA = "books string"
# Size of a bucket's book ID range. Each shard stores only the IDs assigned to it.
BOOKS_PER_BUCKET = 256


class BucketedBookState:
    """Stores a small JSON value per book. Use within a single micro-batch; exiting the ``with`` block saves changes.

    A state store call costs as much as processing dozens of events, almost regardless of payload size. Adjacent books
    therefore share a bucket, which is read and written only once if books are accessed in order.
    """

    def __init__(self, state: MapState) -> None:
        self._state = state
        self._key = None
        self._as_read = "{}"
        self._books: dict[str, Any] = {}

    def __enter__(self) -> BucketedBookState:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if not exc_type:
            self._save()

    def get(self, book_id: int) -> Any:
        """Return the book's value, or None if it is missing. Saved tuples are deserialized as lists."""
        return self._shelf_of(book_id).get(str(book_id))

    def put(self, book_id: int, value: Any) -> None:
        self._shelf_of(book_id)[str(book_id)] = value

    def _shelf_of(self, book_id: int) -> dict[str, Any]:
        if (key := (book_id // BOOKS_PER_BUCKET,)) != self._key:
            self._save()
            self._key, (self._as_read,) = key, self._state.getValue(key) or ("{}",)
            self._books = json.loads(self._as_read)
        return self._books

    def _save(self) -> None:
        if (serialized := json.dumps(self._books)) != self._as_read:
            self._state.updateValue(self._key, (serialized,))
