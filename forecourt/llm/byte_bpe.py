"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid last token: the one with
which its BPE encoding ends. `PrefixEncoding` stores that token for each prefix.
The last token of a longer prefix is found by trying the tokens that end there:
the valid one is compatible with the last token of the prefix before it. So
bytes can be appended without encoding the start again, and after an edit only
the surroundings are encoded anew.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.tables import texts

#: Unicode white space, without the separators that Python adds to it.
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The vocabulary's split pattern, with white space spelt out.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"[^\s", f"[^{_SPACES}")
    .replace(r"\S", f"[^{_SPACES}]")
    .replace(r"\s", f"[{_SPACES}]")
)
#: A space beside other white space: such texts aren't cut at single spaces.
_WIDE = re.compile(f" [{_SPACES}]|[{_SPACES.replace(' ', '')}] ")
#: A word with the space before it.
_WORD = re.compile("^[^ ]+| [^ ]*")
#: Words and pairs of tokens that a worker remembers; it starts anew when they are more.
REMEMBERED = 1_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: a Base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Vocabulary:
    """The tokens, how each was merged, and which of them may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        ends: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                ends.setdefault(token[-3:], {1, 2}).add(len(token))
        #: Lengths that a token may have behind the same three bytes, the longest first.
        self.lengths = {end: sorted(found, reverse=True) for end, found in ends.items()}
        self.apart = _Neighbours(self)
        self._edges: dict[bytes, tuple[list, list]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens of the last merge that makes `token`."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
            k = merges.index(min(merges))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def edges(self, token: bytes) -> tuple[list, list]:
        """What stands at the token's start, and at its end, while it is merged.

        Each part comes with the rank of the merge that takes it up.
        """
        if token not in self._edges:
            never = len(self.ranks)
            first, last = [(token, never)], [(token, never)]
            if len(token) > 1:
                left, right, rank = *self._halves(token), self.ranks[token]
                first += [(p, min(end, rank)) for p, end in self.edges(left)[0]]
                last += [(p, min(end, rank)) for p, end in self.edges(right)[1]]
            self._edges[token] = first, last
        return self._edges[token]


class _Neighbours(dict):
    """For (left, right) tokens, whether BPE leaves them as they are side by side.

    It doesn't if parts of both would have merged across the border before
    either was taken up by its own token. Of equal merges the left goes first.
    Anything may follow the empty start. Pairs are worked out once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        left, right = pair
        edges, rank = self._vocabulary.edges, self._vocabulary.ranks.get
        self[pair] = apart = not left or not any(
            (merged := rank(p + q)) is not None and merged < p_end and merged <= q_end
            for p, p_end in edges(left)[1]
            for q, q_end in edges(right)[0]
        )
        return apart


class PrefixEncoding:
    """The encoding of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self._vocabulary = vocabulary
        self.data = b""
        self._last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self._extend(len(self.data))

    def _extend(self, to: int) -> None:
        """Find the last tokens of the prefixes up to length `to`."""
        data, last, lengths = self.data, self._last, self._vocabulary.lengths.get
        ranks, apart = self._vocabulary.ranks, self._vocabulary.apart
        for end in range(len(last), to + 1):
            for length in lengths(data[end - 3 if end > 3 else 0 : end], (2, 1)):
                if length <= end:
                    token = data[end - length : end]
                    if token in ranks and apart[last[end - length], token]:
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def become(self, data: bytes) -> None:
        """Change to `data`, keeping what the common start has."""
        common, most = 0, min(len(self.data), len(data))
        while common < most and self.data[common] == data[common]:
            common += 1
        del self._last[common + 1 :]
        self.data = data
        self._extend(len(data))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put `new` in place of data[start:end] and encode only its surroundings.

        Behind the edit, a stretch as long as the longest token with the same
        last tokens as before means that all later ones are the same too.
        """
        old, behind = self._last[end + 1 :], self.data[end:]
        self.data, self._last = self.data[:start], self._last[: start + 1]
        self.append(new)
        self.data += behind
        same = 0
        for k, was in enumerate(old):
            self._extend(len(self._last))
            same = same + 1 if self._last[-1] == was else 0
            if same >= self._vocabulary.longest:
                self._last += old[k + 1 :]
                break

    def tokens(self) -> list[bytes]:
        found, end = [], len(self.data)
        while end:
            found.append(self._last[end])
            end -= len(found[-1])
        return found[::-1]


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit numbers; each match of the split pattern is encoded by itself."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self._split = regex.compile(SPLIT)
        self._vocabulary = Vocabulary(ranks)
        self._known: dict[str, bytes] = {}
        self._bytes = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]

    def _pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of each piece. In order, a piece shares its first bytes' last tokens with the one before."""
        ranks, found, encoding = self._vocabulary.ranks, {}, PrefixEncoding(self._vocabulary)
        longer = []
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if data in ranks:
                found[piece] = ranks[data].to_bytes(4, "little")
            else:
                longer.append((data, piece))
        for data, piece in sorted(longer):
            encoding.become(data)
            ids = [ranks[t] for t in encoding.tokens()]
            found[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, batch: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        # Cut at single spaces, each of which begins a piece; texts with other spacing stay whole.
        parts = [[text] if _WIDE.search(text) else [*_WORD.findall(text)] for text in batch]
        new = {w: self._split.findall(w) for part in parts for w in part if w not in known}
        pieces = self._pieces({p for found in new.values() for p in found})
        known.update((w, b"".join(map(pieces.__getitem__, found))) for w, found in new.items())
        return [b"".join(map(known.__getitem__, part)) for part in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode each whole text and decode it again: doc_id, n_tokens, ids, ids_sha256 and decoded_sha256.

    `docs` has doc_id and text; other columns are ignored. `ids` is binary,
    little-endian unsigned 32-bit. A null text counts as empty and has no ids.
    `rank_lines` is the content of a rank file whose ranks are 0 to n - 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(read_ranks(rank_lines))
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = encoder.encode(texts(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids]),
                    ],
                    names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary, ids_sha256 string, decoded_sha256 string"
    )
