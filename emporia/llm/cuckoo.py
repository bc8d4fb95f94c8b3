"""A cuckoo filter over SHA-256 digests, with the digests' records beside it."""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Approximate set of digests that supports deletion.

    Each digest leaves a 16-bit tag in one of two buckets of four slots; the
    other bucket follows from the tag and the bucket at hand, so a tag can move
    without its digest.
    """

    def __init__(self, capacity: int):
        buckets = 1
        while buckets * SLOTS * 0.9 < max(capacity, 1):
            buckets *= 2
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))

    def _tag(self, digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1  # 0 marks a free slot

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self.mask

    def buckets(self, digest: bytes) -> tuple[int, int]:
        first = int.from_bytes(digest[8:16], "little") & self.mask
        return first, self._other(first, self._tag(digest))

    def _find(self, digest: bytes) -> int:
        """Slot that holds the digest's tag, or -1."""
        tag, tags = self._tag(digest), self.tags
        for bucket in self.buckets(digest):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if tags[slot] == tag:
                    return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest) >= 0

    def _place(self, bucket: int, tag: int) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.tags[slot]:
                self.tags[slot] = tag
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """Adds a digest; False if the filter overflows, which loses a tag: rebuild it larger then."""
        tag = self._tag(digest)
        first, second = self.buckets(digest)
        if self._place(first, tag) or self._place(second, tag):
            return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            bucket = self._other(bucket, tag)
            if self._place(bucket, tag):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Removes one tag of a digest that was inserted before."""
        slot = self._find(digest)
        if slot >= 0:
            self.tags[slot] = 0


class DigestStore:
    """Live digests with a record each: the filter answers misses, buckets of full digests confirm hits."""

    def __init__(self, capacity: int = 1024):
        self._reset(capacity)

    def _reset(self, capacity: int) -> None:
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.content: dict[int, dict[bytes, tuple]] = {}

    def _bucket(self, digest: bytes) -> int:
        return min(self.filter.buckets(digest))

    def get(self, digest: bytes) -> tuple | None:
        if digest not in self.filter:
            return None
        return self.content.get(self._bucket(digest), {}).get(digest)

    def put(self, digest: bytes, record: tuple) -> None:
        """Adds a digest or replaces its record."""
        if self.get(digest) is None and not self.filter.insert(digest):
            stored = list(self.items())
            self._reset(2 * self.capacity)
            for old, kept in stored:
                self.put(old, kept)
            self.put(digest, record)
            return
        self.content.setdefault(self._bucket(digest), {})[digest] = record

    def remove(self, digest: bytes) -> None:
        """Forgets a digest; one that is not stored changes nothing."""
        if self.get(digest) is not None:
            self.filter.delete(digest)
            del self.content[self._bucket(digest)][digest]

    def items(self):
        for bucket in self.content.values():
            yield from bucket.items()
