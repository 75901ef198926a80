"""SentencePiece encoding by the unigram model, and decoding.

A text gets a space in front, and each space is part of the piece that follows it; piece
files write that space as U+2581.  The pieces lie in a double-array trie over their UTF-8
bytes, and the Viterbi algorithm finds the segmentation with the greatest sum of log
scores.  Characters without a piece of their own become byte pieces, so that decoding gives
back every text exactly.

No piece of such a vocabulary has a space after another character, so words can be
segmented on their own.  The different words of some megabytes of text are segmented
together, one position of all words after the other.
"""

from __future__ import annotations

import math
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "▁"
SPACE = 32
#: What an unknown character costs beside the worst piece, as in the public library.
UNKNOWN_PENALTY = 10.0
#: Bytes of text that are segmented together.
CHUNK_BYTES = 4_000_000
#: Longer words are segmented one by one.
LONG_WORD = 2_000


# A ligature, a full-width letter, and spaces in a row and at the end, which common normalisers change.
UNCHANGED = "ﬁ  Ａ\t x "


class Trie(NamedTuple):
    """A double-array trie: the child of state s by byte c is base[s] + c + 1 if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


class Vocabulary(NamedTuple):
    trie: Trie
    scores: np.ndarray
    byte_pieces: np.ndarray
    contents: np.ndarray
    starts: np.ndarray


def build_trie(keys: dict[bytes, int]) -> Trie:
    """A trie that maps each key to its piece id."""
    tree: list[dict[int, int]] = [{}]
    ends = {}
    for key, piece in keys.items():
        node = 0
        for byte in key:
            if byte not in tree[node]:
                tree[node][byte] = len(tree)
                tree.append({})
            node = tree[node][byte]
        ends[node] = piece
    used, base, check, own = {0}, {}, {}, {}
    place = {0: 0}
    # States with as many children start where the last of them found room.
    room: dict[int, int] = {}
    for node, children in enumerate(tree):
        state = place[node]
        own[state] = ends.get(node, -1)
        at = room.get(len(children), 0)
        while any(at + byte + 1 in used for byte in children):
            at += 1
        room[len(children)], base[state] = at, at
        for byte, child in children.items():
            place[child] = at + byte + 1
            check[place[child]] = state
            used.add(place[child])
    size = max(max(used), max(base.values())) + 257
    arrays = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    for array, values in zip(arrays, (base, check, own)):
        array[list(values)] = list(values.values())
    return Trie(*arrays)


def log_scores(scores: list[float]) -> list[float]:
    """Log probabilities of the pieces.

    A vocabulary of merges has each piece's negative rank for a score.  Ranks follow frequency, so
    Zipf's law turns them into log probabilities; those of a unigram vocabulary stay as they are.
    """
    if len(scores) < 2 or sorted(scores, reverse=True) != [-float(i) for i in range(len(scores))]:
        return scores
    total = math.log(sum(1 / (rank + 1) for rank in range(len(scores))))
    return [-math.log(1 - score) - total for score in scores]


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file that has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if model.normalize(UNCHANGED) != (" " + UNCHANGED).replace(" ", MARKER):
        raise ValueError(f"{path} changes texts before it encodes them, so they can't be restored")
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = dict(zip(plain, log_scores([model.get_score(i) for i in plain])))
    contents = [b""] * len(ids)
    byte_pieces = [-1] * 256
    for i in ids:
        if model.is_byte(i):
            byte = int(model.id_to_piece(i)[1:-1], 16)
            contents[i], byte_pieces[byte] = bytes([byte]), i
        elif i in scores:
            contents[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    if -1 in byte_pieces:
        raise ValueError(f"{path} lacks byte pieces, so it can't encode every text")
    if any(b" " in contents[i].lstrip(b" ") for i in plain):
        raise ValueError(f"{path} has pieces that span words")
    return Vocabulary(
        build_trie({contents[i]: i for i in plain}),
        np.array([scores.get(i, 0.0) for i in ids]),
        np.array(byte_pieces, np.int32),
        np.frombuffer(b"".join(contents), np.uint8),
        np.cumsum([0, *map(len, contents)]),
    )


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of all runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def segment_long_word(word: np.ndarray, vocabulary: Vocabulary) -> tuple[list[int], list[int], list[int]]:
    """Start, size and piece of a word's segments, -1 for a character without a piece.

    Finds the pieces of many positions at once, and then takes them one by one.
    """
    trie, scores = vocabulary.trie, vocabulary.scores
    unknown = scores.min() - UNKNOWN_PENALTY
    best, piece_to, size_to = [-math.inf] * (len(word) + 1), [-1] * (len(word) + 1), [0] * (len(word) + 1)
    best[0] = 0.0
    for block in range(0, len(word), LONG_WORD):
        lead = word[block : block + LONG_WORD]
        opens = np.flatnonzero((lead & 0xC0) != 0x80)
        lead, opens = lead[opens], opens + block
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        has_char = np.zeros(opens.size, bool)
        live, state, depth, found = np.arange(opens.size), np.zeros(opens.size, np.int64), 0, []
        while live.size:
            to = trie.base[state] + word[opens[live] + depth].astype(np.int64) + 1
            depth += 1
            known = trie.check[to] == state
            live, state = live[known], to[known]
            hit = trie.piece[state] >= 0
            has_char[live[hit & (width[live] == depth)]] = True
            found.append((opens[live[hit]], np.full(hit.sum(), depth), trie.piece[state[hit]], scores[trie.piece[state[hit]]]))
            more = opens[live] + depth < len(word)
            live, state = live[more], state[more]
        rare = ~has_char
        found.append((opens[rare], width[rare], np.full(rare.sum(), -1), np.full(rare.sum(), unknown)))
        starts, sizes, pieces, values = map(np.concatenate, zip(*found))
        order = np.argsort(starts, kind="stable")
        for start, size, piece, value in zip(*(column[order].tolist() for column in (starts, sizes, pieces, values))):
            value += best[start]
            if value > best[start + size]:
                best[start + size], piece_to[start + size], size_to[start + size] = value, piece, size
    segments, end = [], len(word)
    while end:
        segments.append((end - size_to[end], size_to[end], piece_to[end]))
        end -= size_to[end]
    return tuple(map(list, zip(*segments)))


def segment_words(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words that lie one after the other in `data`, and the place where each word's ids begin."""
    trie, scores = vocabulary.trie, vocabulary.scores
    unknown = scores.min() - UNKNOWN_PENALTY
    taken = np.full(data.size, -1, np.int32)

    def take(at: np.ndarray, size: np.ndarray, piece: np.ndarray) -> None:
        """Notes pieces at their first bytes, and byte pieces at every byte of other characters."""
        taken[at] = piece
        for i in range(4):
            rare = at[(piece < 0) & (size > i)] + i
            taken[rare] = vocabulary.byte_pieces[data[rare]]

    starts = np.concatenate([[0], ends[:-1]])
    is_long = ends - starts > LONG_WORD
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        at, size, piece = map(np.array, segment_long_word(data[start:end], vocabulary))
        take(start + at, size, piece)
    order = np.argsort(starts - ends, kind="stable")[is_long.sum() :]
    starts, ends = starts[order], ends[order]
    lengths = ends - starts
    # Every word has one node more than bytes, so that its end is not the next one's start.
    nodes = starts + order
    best = np.full(data.size + len(is_long), -np.inf)
    best[nodes] = 0.0
    piece_to = np.full(best.size, -1, np.int32)
    size_to = np.zeros(best.size, np.int32)

    def reach(target: np.ndarray, score: np.ndarray, piece: np.ndarray | int, size: np.ndarray | int) -> None:
        better = score > best[target]
        target = target[better]
        best[target] = score[better]
        piece_to[target] = piece[better] if isinstance(piece, np.ndarray) else piece
        size_to[target] = size[better] if isinstance(size, np.ndarray) else size

    for offset in range(int(lengths[0]) if len(lengths) else 0):
        longer = np.searchsorted(-lengths, -offset)
        at = starts[:longer] + offset
        lead = data[at]
        opens = np.flatnonzero((lead & 0xC0) != 0x80)
        at, lead, node, end = at[opens], lead[opens], nodes[opens] + offset, ends[opens]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        has_char = np.zeros(at.size, bool)
        live, state, depth = np.arange(at.size), np.zeros(at.size, np.int64), 0
        while live.size:
            to = trie.base[state] + data[at[live] + depth].astype(np.int64) + 1
            depth += 1
            known = trie.check[to] == state
            live, state = live[known], to[known]
            piece = trie.piece[state]
            hit = piece >= 0
            whole, piece = live[hit], piece[hit]
            has_char[whole[width[whole] == depth]] = True
            reach(node[whole] + depth, best[node[whole]] + scores[piece], piece, depth)
            more = at[live] + depth < end[live]
            live, state = live[more], state[more]
        rare = np.flatnonzero(~has_char)
        reach(node[rare] + width[rare], best[node[rare]] + unknown, -1, width[rare])

    left, at, shift = nodes + lengths, ends, nodes - starts
    while left.size:
        size, piece = size_to[left], piece_to[left]
        left, at = left - size, at - size
        take(at, size, piece)
        more = left - shift > starts
        left, at, shift, starts = left[more], at[more], shift[more], starts[more]
    return taken[taken >= 0], np.concatenate([[0], np.cumsum(taken >= 0)])


def encode(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and the place where each text's ids end."""
    data = np.frombuffer(b"".join(b" " + text if text else b"" for text in texts), np.uint8)
    text_ends = np.cumsum([len(text) + bool(text) for text in texts], dtype=np.int64)
    if not data.size:
        return np.zeros(0, np.int32), text_ends
    opens = data == SPACE
    opens[1:] &= data[:-1] != SPACE
    opens[text_ends[text_ends < data.size]] = True
    word_starts = np.flatnonzero(opens)
    offsets = np.concatenate([word_starts, [data.size]]).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(word_starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    different = b"".join(coded.dictionary.to_pylist())
    ends = np.cumsum([len(word) for word in coded.dictionary.to_pylist()], dtype=np.int64)
    ids, firsts = segment_words(np.frombuffer(different, np.uint8), ends, vocabulary)
    firsts = firsts[np.concatenate([[0], ends])]
    codes = coded.indices.to_numpy()
    counts = np.diff(firsts)[codes]
    totals = np.concatenate([[0], np.cumsum(counts)])
    return ids[ragged(firsts[codes], counts)], totals[np.searchsorted(word_starts, text_ends)]


def decode(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """The texts whose piece ids lie one after the other in `ids`."""
    sizes = np.diff(vocabulary.starts)[ids]
    data = vocabulary.contents[ragged(vocabulary.starts[ids], sizes)].tobytes()
    cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])].tolist()
    return [data[a + 1 : b] for a, b in zip(cuts, cuts[1:])]


def chunks(sizes: list[int], most: int) -> list[tuple[int, int]]:
    """Ranges of items whose sizes add up to about `most`."""
    bounds, total = [0], 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            bounds.append(i)
            total = 0
        total += size
    return list(zip(bounds, [*bounds[1:], len(sizes)]))


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoder(df: DataFrame, vocabulary: Vocabulary):
    """A column function that turns a text into its piece ids; null and empty texts have none."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        rows = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        parts = []
        for a, b in chunks(list(map(len, rows)), CHUNK_BYTES):
            ids, ends = encode(rows[a:b], shared.value)
            parts.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids))
        return pa.concat_arrays(parts)

    return encoded


def decoder(df: DataFrame, vocabulary: Vocabulary):
    """A column function that turns piece ids back into text; null ids give an empty text.

    Ids that don't make up valid UTF-8 give replacement characters.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.StringType())
    def decoded(rows: pa.Array) -> pa.Array:
        texts: list[str] = []
        sizes = rows.value_lengths().fill_null(0).to_pylist()
        for a, b in chunks(sizes, CHUNK_BYTES // 4):
            ids = rows[a:b].flatten().to_numpy()
            texts += [t.decode("utf-8", "replace") for t in decode(ids, np.cumsum(sizes[a:b]), shared.value)]
        return pa.array(texts, pa.string())

    return decoded


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, piece_ids, n_pieces and `restored`, whether decoding gives the text back.

    `model_path` defaults to the 32k-piece model in the folder that TOKENIZER_DIR names.  Null texts
    count as empty and have no pieces.
    """
    vocabulary = load_vocabulary(_model_path(model_path))
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encoded.withColumn("piece_ids", encoder(docs, vocabulary)(encoded["text"]))
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").alias("n_pieces"),
        (decoder(docs, vocabulary)("piece_ids") == F.col("text")).alias("restored"),
    )
