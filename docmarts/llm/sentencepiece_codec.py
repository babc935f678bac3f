"""SentencePiece encoding and decoding of whole text columns.

Text is cut into words, marked by the spaces before them, wherever two
characters meet that stand side by side in no piece.  No piece reaches into
the next word, so a distinct word is encoded once: sorted, the words form a
trie that is walked depth-first, and a word starts from the forward states
that it shares with the word before it.

The state of a prefix is the last piece of its encoding.  For a byte-pair
model, exactly one piece can end a prefix such that the pair of it and the
piece before is what merging would give, so this one pass finds the same
pieces as merging in order of rank does.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import flat_bytes, slices

MARK = "▁"
REMEMBERED = 250_000
SLICE = 4 << 20


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback, and encodings already found."""

    def __init__(self, pieces: list[str], normal: list[bool], scores: list[float], byte_ids: list[int]):
        self.pieces, self.normal, self.scores, self.byte_ids = pieces, normal, scores, byte_ids
        self.ids = {p: i for i, p in enumerate(pieces) if normal[i]}
        self.rank = {p: -scores[i] for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.fits: dict[int, dict[int, bool]] = defaultdict(dict)
        # Bytes that stand side by side in some piece or some character; text is cut between all others.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in self.ids:
            own = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
            self.joined[own[:-1], own[1:]] = True
        self.known: dict[bytes, bytes] = {}

    def __reduce__(self):
        return Vocabulary, (self.pieces, self.normal, self.scores, self.byte_ids)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file; one that changes its input before encoding is refused."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = " Ａ  ﬁ x"
        if model.normalize(probe) != MARK + probe.replace(" ", MARK):
            raise ValueError("only models that leave text as it is and add a leading space are supported")
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        pieces = [model.id_to_piece(i) for i in ids]
        return cls(pieces, normal, [model.get_score(i) for i in ids], byte_ids)

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Plain byte-pair merging of a short text, best score first, then leftmost, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            options = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not options:
                break
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at the left (0) or right (-1) edge while a piece is merged, and the rank that ends it."""
        whole = piece
        if (whole, side) not in self.edges:
            found = [(piece, float("inf"))]
            while len(piece) > 1:
                piece, end = self.merge(piece, 2)[side], self.rank[piece]
                found.append((piece, end))
            self.edges[whole, side] = found
        return self.edges[whole, side]

    def pair_fits(self, before: int, piece: int) -> bool:
        """Whether merging leaves this piece as it is after that one; -1 stands for no or an unknown piece.

        It does unless some merge over their border would come before the
        merges that use up its two parts; of equal ones the left comes first.
        """
        own = self.pieces[piece]
        if before < 0:
            fit = self.merge(own) == [own]
        else:
            rank = self.rank
            fit = self.pair_fits(-1, piece) and not any(
                a + b in rank and rank[a + b] < a_end and rank[a + b] <= b_end
                for a, a_end in self.edge(self.pieces[before], -1) for b, b_end in self.edge(own, 0))
        self.fits[before][piece] = fit
        return fit

    def learn(self, words: list[str]) -> None:
        """Encode sorted distinct words into ``known``, reusing the states of shared prefixes."""
        get, pair_fits, longest = self.ids.get, self.pair_fits, self.longest
        # For each prefix: its last piece (-1: unknown character), where that starts, and what may follow it.
        last, start, follow = [-1], [0], [self.fits[-1]]
        previous = ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], start[shared + 1:], follow[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # At most one piece fits, so the likeliest is tried first: the last piece with one more character.
                begin = start[-1]
                piece = get(word[begin:end])
                if piece is None or not follow[begin].get(piece):
                    for begin in range(end - 1, max(0, end - longest) - 1, -1):
                        piece = get(word[begin:end])
                        if piece is not None:
                            fit = follow[begin].get(piece)
                            if fit or fit is None and pair_fits(last[begin], piece):
                                break
                    else:
                        piece, begin = -1, end - 1
                last.append(piece)
                start.append(begin)
                follow.append(self.fits[piece])
            found, end = [], len(word)
            while end:
                if last[end] >= 0:
                    found.append(last[end])
                else:
                    found += [self.byte_ids[b] for b in reversed(word[start[end]:end].encode())]
                end = start[end]
            found.reverse()
            self.known[word.replace(MARK, " ").encode()] = array("i", found).tobytes()
            previous = word

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Piece ids of each text; null and empty texts have none."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        column = pc.replace_substring(column, MARK, " ")
        column = pc.if_else(pc.equal(pc.binary_length(column), 0), column,
                            pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
        data, offsets = flat_bytes(column)
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~self.joined[data[:-1], data[1:]]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(sorted(w.decode().replace(" ", MARK) for w in distinct if w not in self.known))
        found = [self.known[w] for w in distinct]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        codes = coded.indices.to_numpy()
        bounds = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])[np.searchsorted(cuts[:-1], offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lists.take(coded.indices).flatten())

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids; bytes that form no character become U+FFFD, null gives empty text."""
        table = [p.replace(MARK, " ").encode() if n else b"" for p, n in zip(self.pieces, self.normal)]
        for byte, i in enumerate(self.byte_ids):
            table[i] = bytes([byte])
        column = pc.fill_null(column, pa.scalar([], column.type))
        counts = pc.list_value_length(column).to_numpy()
        data, ends = flat_bytes(pa.array(table, pa.large_binary()).take(column.flatten()))
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        # The encoder added one space in front of each text.
        heads = bounds[:-1][np.diff(bounds) > 0]
        heads = heads[data[heads] == 0x20]
        bounds = bounds - np.searchsorted(heads, bounds)
        texts = pa.Array.from_buffers(pa.large_binary(), len(column), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.delete(data, heads))])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def encoded(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each text, and on demand the text decoded from them again.

    The marks that stand for spaces inside a model decode as spaces.  Other
    columns stay; earlier ones of the new names are replaced.
    """
    docs = docs.drop(pieces, *([decoded] if decoded else []))
    schema = docs.withColumn(pieces, F.array().cast("array<int>"))
    schema = (schema.withColumn(decoded, F.lit("")) if decoded else schema).schema
    columns = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            ids = sent.value.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), ids, *([sent.value.decode(ids)] if decoded else [])],
                names=schema.names)

    return docs.mapInArrow(run, schema)


def piece_sequences(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, with their number and the text they decode to.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encoded(docs, vocabulary, decoded="decoded") \
        .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
