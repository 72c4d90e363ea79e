"""A cuckoo filter over digests that also stores the content for each fingerprint."""

from collections.abc import Iterator
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 64


@dataclass(slots=True, eq=False)
class Entry:
    """A distinct content value, with its occurrence count and largest document id."""

    digest: bytes
    content: bytes
    keep_id: int | None = None
    copies: int = 1


class CuckooIndex:
    """A per-task index. Each entry is stored in one of two buckets, keyed by a 16-bit fingerprint of its digest."""

    def __init__(self, bucket_bits: int = 10):
        self._start_empty(2**bucket_bits)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for bucket in self._entries for entry in bucket)

    @property
    def capacity(self) -> int:
        """The total number of slots, including empty ones."""
        return len(self._entries) * SLOTS_PER_BUCKET

    def find(self, digest: bytes, content: bytes) -> Entry | None:
        """Return the entry with this content, or None. Fingerprints can collide, so each match is verified."""
        fingerprint, primary_bucket = self._locate(digest)
        for bucket in (primary_bucket, self._other(primary_bucket, fingerprint)):
            if fingerprint in self._marks[bucket]:
                for stored_fingerprint, entry in zip(
                    self._marks[bucket], self._entries[bucket], strict=True
                ):
                    if stored_fingerprint == fingerprint and entry.content == content:
                        return entry
        return None

    def insert(self, entry: Entry) -> None:
        """Insert an entry. If relocation can't free a slot, double the capacity and rehash from the stored digests."""
        pending = [entry]
        while pending:
            if (displaced := self._place(pending.pop())) is not None:
                pending += [displaced, *self]
                self._start_empty(2 * len(self._entries))

    def delete(self, entry: Entry) -> None:
        """Remove an existing entry. Other entries with the same fingerprint are unaffected."""
        fingerprint, primary_bucket = self._locate(entry.digest)
        bucket = (
            primary_bucket
            if entry in self._entries[primary_bucket]
            else self._other(primary_bucket, fingerprint)
        )
        slot = self._entries[bucket].index(entry)
        del self._marks[bucket][slot], self._entries[bucket][slot]

    def _start_empty(self, num_buckets: int) -> None:
        self._marks: list[list[int]] = [[] for _ in range(num_buckets)]
        self._entries: list[list[Entry]] = [[] for _ in range(num_buckets)]

    def _locate(self, digest: bytes) -> tuple[int, int]:
        """Return the fingerprint and primary bucket. The digest prefix is the partition key, so it isn't used here."""
        return int.from_bytes(digest[-2:]), int.from_bytes(digest[-10:-2]) % len(
            self._entries
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket for either of an entry's two buckets, using only the fingerprint."""
        return (bucket ^ fingerprint * 0x5BD1E995) % len(self._entries)

    def _place(self, entry: Entry) -> Entry | None:
        """Place an entry, relocating others to their alternate buckets. Return the entry left unplaced, if any."""
        fingerprint, bucket = self._locate(entry.digest)
        if len(self._marks[bucket]) == SLOTS_PER_BUCKET:
            bucket = self._other(bucket, fingerprint)
        for kick in range(_MAX_KICKS):
            fingerprints = self._marks[bucket]
            entries = self._entries[bucket]
            fingerprints.append(fingerprint)
            entries.append(entry)
            if len(fingerprints) <= SLOTS_PER_BUCKET:
                return None
            slot = (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint = fingerprints.pop(slot)
            entry = entries.pop(slot)
            bucket = self._other(bucket, fingerprint)
        return entry
