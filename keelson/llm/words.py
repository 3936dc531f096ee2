"""Words of whole texts as 64-bit hashes, computed over Arrow buffers with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  A null text has no words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

NO_LETTER = np.ones(256, bool)  # of ASCII letters and the bytes of all other scripts
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# first bytes of characters of scripts that mostly don't put blanks between words; 0xE2 begins punctuation
WIDE = np.zeros(256, bool)
WIDE[[0xE0, 0xE1, *range(0xE3, 0xEE), *range(0xEF, 0xF5)]] = True
WIDE_PIECE = 9  # bytes: three characters

# the first k bytes of a little-endian 64-bit number
FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
LONG_WORD = 512  # bytes; longer words are rare and hashed one by one


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``max_bytes`` of text each; a longer text is one part."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    part = np.cumsum(lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(raw: np.ndarray, at: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words in ``raw``, and for each text the number of its first word.

    ``between`` says of each byte value whether it stands between words."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    solid = ~between[raw]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = at[(at > 0) & (at < len(raw))]  # texts lie side by side without a separator
    first[inner], last[inner - 1] = solid[inner], solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def eight_bytes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``raw`` with zeros after it, and the eight bytes from each of its places on as one number."""
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[:len(raw)] = raw
    return padded, np.ndarray((len(raw) + 1,), "<u8", buffer=padded, strides=(1,))


def letter_pieces(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, and for each text the number of its first one.

    In scripts without blanks a run can be a whole paragraph, so there each character begins
    a piece of its own that overlaps with the next ones."""
    starts, ends, firsts = word_spans(raw, at, NO_LETTER)
    wide = WIDE[raw]
    wide[:-1] &= (raw[:-1] != 0xE1) | (raw[1:] < 0xB8)  # further Latin and Greek letters
    begin = np.flatnonzero(wide)
    if not len(begin):
        return starts, ends, firsts
    after = begin + 3 + (raw[begin] >= 0xF0)
    after = after[after < ends[np.searchsorted(starts, begin, "right") - 1]]
    cuts = np.unique(np.concatenate([starts, begin, after]))
    until = np.where(wide[cuts], cuts + WIDE_PIECE, np.append(cuts[1:], len(raw)))
    return cuts, np.minimum(until, ends[np.searchsorted(starts, cuts, "right") - 1]), np.searchsorted(cuts, at)


def word_beginnings(texts: pa.Array, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of each run of letters, and for each text the number of its
    first run.  There is a column for each of ``lengths``, where a shorter run has itself, and
    a last one for the whole run.  A word is thus known by its stem too, whatever its ending
    or the punctuation around it."""
    raw, at = text_bytes(texts)
    starts, ends, firsts = letter_pieces(raw, at)
    lower, eight = eight_bytes(LOWER[raw])
    begin, size = eight[starts], ends - starts
    columns = [mix((begin & FIRST[np.minimum(size, k)]) + np.uint64(k)) for k in lengths]
    return np.stack([*columns, span_hashes(lower, eight, starts, ends)], 1), firsts


def span_hashes(lower: np.ndarray, eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of all bytes of each span."""
    length = ends - starts
    h = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = mix(h ^ (eight[starts] & FIRST[np.minimum(length, 8)]))
    left, done = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
    while len(left):
        piece = eight[starts[left] + done] & FIRST[np.minimum(length[left] - done, 8)]
        h[left] = mix(h[left] ^ piece)
        done += 8
        left = left[length[left] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(lower[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        h[i] = int.from_bytes(digest, "little")
    return h


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its first word."""
    raw, at = text_bytes(texts)
    starts, ends, firsts = word_spans(raw, at)
    return span_hashes(*eight_bytes(LOWER[raw]), starts, ends), firsts


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ones of ``numbers`` in order.  Sorting is faster here than numpy's hash table."""
    numbers = np.sort(numbers)
    new = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return numbers[new]


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; a text with
    fewer words has its whole sequence as the only one, a text without words has none."""
    runs = words
    for k in range(1, size):
        runs = mix(runs[:max(0, len(words) - k)]) + words[k:]
    found = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= size:
            found.append(distinct(runs[a:b - size + 1]))
        elif b > a:
            whole = words[a]
            for w in words[a + 1:b]:
                whole = mix(np.array([whole]))[0] + w
            found.append(np.array([whole ^ np.uint64(b - a)], np.uint64))
        else:
            found.append(words[:0])
    return found
