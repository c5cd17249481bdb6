"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The model file is compiled into a transducer: the normaliser's rewriting of spaces, one arc
for each piece, and byte arcs for characters that no piece covers. Composed with a text,
it gives a graph over text positions. The path of least total weight is the encoding.

For unigram models an arc weighs the negated piece score. For BPE models all arcs weigh the
same, but two pieces may follow each other only if merging would not join across their
border. With that rule every prefix of a text has exactly one path, which is the encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
CACHED_WORDS = 400_000
#: Stands for the id of a string that is no piece.
NO_PIECE = -1


class PieceTransducer:
    """Encoder and decoder compiled from a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that normalise nothing but spaces are supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.leading_space = rules.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.arcs, self.weights, self.byte_ids, self.surfaces = {}, [], {}, []
        for i, piece in enumerate(proto.pieces):
            self.weights.append(-piece.score)
            surface = piece.piece.replace(SPACE, " ").encode()
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:-1], 16)
                self.byte_ids[value] = i
                surface = bytes([value])
            elif piece.type == kinds.NORMAL:
                self.arcs[piece.piece] = i
            else:
                surface = b"" if piece.type == kinds.CONTROL else b" \xe2\x81\x87 "
            self.surfaces.append(surface)
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        self.unknown_weight = max(self.weights) + 10
        # Without pieces that go on past a word's end, words can be encoded one by one.
        whole = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.arcs)
        self._words = re.compile("(?s).+" if whole else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        # States reached by reading characters; "" lists the pieces read on the way, longest first.
        self.states: dict = {"": ()}
        for piece in sorted(self.arcs):
            state = self.states
            for char in piece:
                state = state.setdefault(char, {"": state[""]})
            state[""] = (piece, *state[""])
        self.longest = max(map(len, self.arcs), default=1)
        self._cache = _Known(self.shortest_path)
        self._follows = _Known(self.may_follow)

    def normalise(self, text: str) -> str:
        """Spaces as the model's own mark, with one more in front."""
        return (SPACE if text and self.leading_space else "") + text.replace(" ", SPACE)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        for known in (self._cache, self._follows):
            if len(known) > CACHED_WORDS:
                known.clear()
        words = self._words.findall(self.normalise(text))
        return np.frombuffer(b"".join(map(self._cache.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the space added in front."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text

    def shortest_path(self, word: str) -> bytes:
        """Compose one normalised word with the transducer; the ids on the lightest path, as bytes."""
        path = self._only_path(word) if self.merges else self._lightest_path(word)
        out = array("i")
        for arc in path:
            i = self.arcs.get(arc, NO_PIECE)
            if i != NO_PIECE:
                out.append(i)
            else:
                out.extend(self.byte_ids[b] for b in arc.encode("utf-8", "replace"))
        return out.tobytes()

    def _arcs_from(self, word: str, begin: int) -> tuple[str, ...]:
        """Pieces that the word has at a position, longest first, or its bare character."""
        state = self.states
        for char in word[begin : begin + self.longest]:
            if char not in state:
                break
            state = state[char]
        return state[""] or (word[begin : begin + 1],)

    def _lightest_path(self, word: str) -> list[str]:
        """Relax the arcs position by position; bytes weigh more than any piece."""
        best = [(0.0, "")] + [(float("inf"), "")] * len(word)
        for begin in range(len(word)):
            single = word[begin]
            for arc in {single, *self._arcs_from(word, begin)}:
                i = self.arcs.get(arc, NO_PIECE)
                weight = best[begin][0] + (self.weights[i] if i != NO_PIECE else self.unknown_weight)
                if weight < best[begin + len(arc)][0]:
                    best[begin + len(arc)] = (weight, arc)
        path, end = [], len(word)
        while end:
            path.append(best[end][1])
            end -= len(path[-1])
        return path[::-1]

    def _only_path(self, word: str) -> list[str]:
        """Follow allowed arcs, longest first; a position that leads nowhere is left for good."""
        at, last, path = 0, "", []
        choices, closed = [iter(self._arcs_from(word, 0))], set()
        while at < len(word):
            for arc in choices[-1]:
                if self._follows[last, arc] and at + len(arc) not in closed:
                    path.append(arc)
                    at, last = at + len(arc), arc
                    choices.append(iter(self._arcs_from(word, at)))
                    break
            else:
                choices.pop()
                closed.add(at)
                at -= len(path.pop())
                last = path[-1] if path else ""
        return path

    def may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of both pieces ends in exactly these two."""
        return not pair[0] or self._merge("".join(pair)) == [*pair]

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            joined = [self.arcs.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
            found = [(self.weights[i], at) for at, i in enumerate(joined) if i != NO_PIECE]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class _Known(dict):
    """Results of a function by argument, filled on demand."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        self[key] = result = self.function(key)
        return result


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """One transducer for all tasks of a worker process, so that they share its known words."""
    return PieceTransducer(model)


def load_model(path: str) -> bytes:
    """The serialized model at a local path, read once where the job is defined."""
    return sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``decodes`` to documents with a ``text``.

    ``decodes`` says whether decoding the ids gives the text back, which fails only for
    texts that hold the model's own space mark. Null and empty texts have no pieces. Other
    columns are carried along; one named like an added column is replaced.
    """
    schema = "struct<piece_ids:array<int>,n_pieces:int,decodes:boolean>"

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled(model)
        for batch in batches:
            ids, decodes = [], []
            for text in batch.to_pylist():
                ids.append(transducer.encode(text or ""))
                decodes.append(transducer.decode(ids[-1]) == (text or ""))
            sizes = np.array([len(i) for i in ids], dtype=np.int32)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else sizes))
            yield pa.StructArray.from_arrays([lists, pa.array(sizes), pa.array(decodes, pa.bool_())], ["piece_ids", "n_pieces", "decodes"])

    encoded = docs.select(F.struct("*").alias("row"), encode(F.col("text")).alias("encoded"))
    names = ("piece_ids", "n_pieces", "decodes")
    return encoded.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in names), "encoded.*")
