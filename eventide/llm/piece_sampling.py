"""Sampled segmentations of texts into vocabulary pieces, and lossless decoding.

A text is a lattice of pieces. Forward filtering sums the weights of all ways to reach each
position; backward sampling then walks from the end and picks each piece with its exact
probability. No piece crosses the start of a word, so words are filtered once and sampled
wherever they occur. The random number at a position depends only on the row's key and the
position, so a rerun, another split of the table or a retried task gives the same pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import beside, packed
from eventide.session import read_table

BLANK = "▁"
RUN = re.compile(" ( *)")
# A piece's weight falls with its rank in the vocabulary: 1 / (rank + FLAT) ** SHARP. A
# smaller SHARP gives more varied segmentations.
FLAT = 100
SHARP = 1.0
# Characters that a task samples at a time; a longer text is sampled alone.
GROUP = 1_000_000
SEED = 11


class Pieces:
    """The vocabulary as a tree of characters, and lattices of words over it."""

    def __init__(self, model: bytes, sharp: float = SHARP):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes: list[bytes] = []
        pieces, weights, letters = {}, [], set()
        for i in range(sp.get_piece_size()):
            piece, weight = sp.id_to_piece(i), 0.0
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes.append(bytes([value]))
                pieces[self.mark(value)] = i
            elif sp.is_control(i) or sp.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(BLANK, " ").encode())
                pieces[piece], weight = i, -sharp * np.log(i + FLAT)
                letters |= {piece} if len(piece) == 1 else set()
            weights.append(weight)
        self.weights = np.array([*weights, -np.inf])  # the last one stands for no piece
        self.longest = max(map(len, pieces))
        self.sizes = np.zeros(len(weights), np.int64)  # in characters
        self.sizes[list(pieces.values())] = list(map(len, pieces))
        # Characters without a piece of their own are spelled in bytes; so is the blank's own sign.
        self.spelled = re.compile(f"[^{re.escape(''.join(sorted(letters - {BLANK})))} ]")
        steps: dict[int, int] = {}
        ends = [len(weights)]
        for piece, i in pieces.items():
            state = 0
            for c in piece:
                state = steps.setdefault(state << 21 | ord(c), len(ends))
                if state == len(ends):
                    ends.append(len(weights))
            ends[state] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.states = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.ends = np.array(ends, np.int32)

    @staticmethod
    def mark(byte: int) -> str:
        """The character that stands for a spelled byte inside a lattice."""
        return chr(0x10FE00 + byte)

    def lattice(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Filter words forward over the lattice of their pieces.

        ``codes`` has the words' characters, each word followed by a line feed. A node is a
        position in a word; nodes are numbered by position, and the longest word comes first
        at each. Returns the words' last nodes, each node's first edge, and of each edge the
        node it comes from, its piece and the summed probability up to it.
        """
        order = np.argsort(-sizes, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        longer = np.searchsorted(-sizes[order], -np.arange(sizes.max() + 1), side="right")
        base = np.concatenate([[0], np.cumsum(longer)])
        word = np.repeat(np.arange(len(sizes)), sizes + 1)
        node = base[np.arange(len(codes)) - starts[word]] + rank[word]

        at = np.flatnonzero(codes != 10)
        state, found = np.zeros(len(at), np.int64), []
        for length in range(1, self.longest + 1):
            wanted = state << 21 | codes[at + length - 1]
            k = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            on = self.steps[k] == wanted
            at, state = at[on], self.states[k[on]]
            piece = self.ends[state]
            known = piece < len(self.weights) - 1
            found.append((node[at[known]], node[at[known] + length], piece[known]))
            if not len(at):
                break
        counts = sum(np.bincount(into, minlength=base[-1]) for _, into, _ in found)
        first = np.concatenate([[0], np.cumsum(counts)])
        free = first[:-1].copy()
        source, pieces = np.empty(first[-1], np.int64), np.empty(first[-1], np.int32)
        for start, into, piece in reversed(found):
            source[free[into]], pieces[free[into]] = start, piece
            free[into] += 1

        bounds = self.weights[pieces].astype(np.float64)
        ahead = np.zeros(base[-1])
        for low, high in zip(base[1:-1].tolist(), base[2:].tolist()):
            a, b = first[low], first[high]
            ways = bounds[a:b] + ahead[source[a:b]]
            begins, n = first[low:high] - a, counts[low:high]
            top = np.maximum.reduceat(ways, begins)
            sums = np.cumsum(np.exp(ways - np.repeat(top, n)))
            before = np.concatenate([[0.0], sums])[begins]
            total = sums[begins + n - 1] - before
            ahead[low:high] = top + np.log(total)
            bounds[a:b] = (sums - np.repeat(before, n)) / np.repeat(total, n)
        bounds[first[1:][counts > 0] - 1] = 1.0
        return base[sizes] + rank, first, source, pieces, bounds

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Pieces of each text, drawn by its key."""
        spelled = [self.spelled.sub(lambda m: "".join(map(self.mark, m[0].encode())), t) for t in texts]
        # A word starts with the last blank before it; further blanks of a run stay with it.
        lines = [RUN.sub(r"\n\1", " " + t)[1:] if "  " in t or t[:1] == " " else t.replace(" ", "\n") for t in spelled]
        split = pc.split_pattern(pa.array([t if s else None for s, t in zip(texts, lines)], pa.large_string()), "\n")
        counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        words = pc.list_flatten(split).dictionary_encode()
        if not len(words):
            return [np.zeros(0, np.int32) for _ in texts]
        text = BLANK + ("\n" + BLANK).join(words.dictionary.to_pylist()).replace(" ", BLANK) + "\n"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        stops = np.flatnonzero(codes == 10)
        starts = np.concatenate([[0], stops[:-1] + 1])
        last, first, source, pieces, bounds = self.lattice(codes, starts, stops - starts)

        found = words.indices.to_numpy()
        left, at = (stops - starts)[found], last[found]
        firsts = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(left)
        place = (ends - np.repeat(np.concatenate([[0], ends])[firsts[:-1]], counts)).astype(np.uint64)  # in the row's text
        key = np.repeat(keys.astype(np.uint64), counts)
        active, taken, steps = np.arange(len(found)), [], np.zeros(len(found), np.int64)
        while len(active):
            u, edge = uniform(key, place), first[at]
            short = np.flatnonzero(bounds[edge] < u)
            while len(short):
                edge[short] += 1
                short = short[bounds[edge[short]] < u[short]]
            piece = pieces[edge]
            taken.append((active, piece))
            steps[active] += 1
            length = self.sizes[piece]
            left = left - length
            go = left > 0
            active, left, at, place, key = active[go], left[go], source[edge][go], (place - length.astype(np.uint64))[go], key[go]
        upto = np.cumsum(steps)
        out = np.empty(upto[-1], np.int32)
        for k, (who, what) in enumerate(taken):
            out[upto[who] - 1 - k] = what
        return np.split(out, np.concatenate([[0], upto])[firsts[1:-1]])

    def decode(self, pieces: list[int]) -> str:
        """The text that pieces spell."""
        return b"".join(map(self.bytes.__getitem__, pieces)).decode()[1:]


def uniform(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, that depend on a key and a position only."""
    x = key + place * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def groups(texts: list[str]) -> Iterator[slice]:
    """Slices of texts with about ``GROUP`` characters each; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def piece_sampler(spark: SparkSession, path: str, seed: int = SEED, sharp: float = SHARP):
    """A function from a text and a key column to the text's sampled ``pieces`` and ``lossless``.

    ``lossless`` says whether the pieces, decoded again, give the text. Null counts as empty
    and has no pieces. The model file is read here and sent to the executors once.
    """
    with open(path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    held: list[Pieces] = []  # built in the task, once for each Python worker

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not held:
            held.append(Pieces(model.value, sharp))
        known, rows, keys, out, same = held[0], [t or "" for t in texts.to_pylist()], keys.to_numpy().view(np.uint64), [], []
        for part in groups(rows):
            found = known.sample(rows[part], keys[part])
            same += [known.decode(p.tolist()) == t for p, t in zip(found, rows[part])]
            out += found
        sizes = np.cumsum([0, *map(len, out)]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([np.zeros(0, np.int32), *out])))
        return pa.StructArray.from_arrays([pieces, pa.array(same, pa.bool_())], ["pieces", "lossless"])

    return lambda text, key: F.arrow_udf(encode, "struct<pieces:array<int>,lossless:boolean>")(
        text, F.xxhash64(F.lit(seed), key))


def encode(docs: DataFrame, sampler, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``pieces`` and ``lossless``.

    Rows with equal keys and texts get equal pieces.
    """
    return packed(docs, sampler(docs[text], docs[key]).alias("found")).select("row", "found.pieces", "found.lossless")


def model_path(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document with a sampled segmentation of its whole text; ``tokenizers`` is the models' folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = encode(docs, piece_sampler(spark, model_path(tokenizers)))
    return found.select(*beside(["doc_id"], n_pieces=F.size("pieces"), lossless=F.col("lossless"), pieces=F.col("pieces")))
