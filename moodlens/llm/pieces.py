"""SentencePiece ids of texts of any length, and texts from ids.

In a byte-pair model, two neighbouring pieces can stand in an encoding exactly if they
are the encoding of their joint text. A path through the lattice of all pieces that match
a text scores 0 if all its neighbours fit and minus infinity otherwise; the one path with
score 0 is the encoding that the model's library gives.

Giant documents are cut into chunks, whatever stands at the cut. Each chunk gives, on its
own, a max-plus transfer matrix between the states at its two ends: the piece that lies
across or ends at the cut. The products of these matrices, an associative operation, tell
the state at every cut, and each chunk is then traced back on its own. No task ever
holds more than one chunk's lattice. What lies between the first and last free position
of a chunk, and every document shorter than a chunk, is encoded by the model's library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moodlens.llm.memory import kept_for_stage
from moodlens.llm.words import slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

CHUNK = 1 << 15
SPACE = "▁"
# A piece holds white space only at its start, or only white space; so none crosses into a new unit.
UNIT_START = regex.compile(f"(?<=[^{SPACE}]){SPACE}")
# The state where no piece binds the next one: at the start of a unit or after an unknown character.
FREE = -1

State = tuple[int, int]  # the last piece, and how many characters it reaches beyond the cut
Moves = dict[State, dict[State, float]]  # the finite entries of a max-plus matrix


def product(left: Moves, right: Moves) -> Moves:
    """Max-plus product of two transfer matrices."""
    out: Moves = {}
    for start, middle in left.items():
        row: dict[State, float] = {}
        for state, score in middle.items():
            for end, more in right.get(state, {}).items():
                row[end] = max(row.get(end, float("-inf")), score + more)
        if row:
            out[start] = row
    return out


class PieceLattice:
    """The pieces of a byte-pair SentencePiece model and which of them may be neighbours."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.vocab_size()
        self.texts = [self.model.id_to_piece(i) for i in range(n)]
        self.plain = [not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or
                           self.model.is_unused(i)) for i in range(n)]
        # Ids of pieces; FREE for a text that only begins one.
        self.begun = {t[:k]: FREE for t, plain in zip(self.texts, self.plain) if plain for k in range(1, len(t) + 1)}
        self.begun |= {t: i for i, (t, plain) in enumerate(zip(self.texts, self.plain)) if plain}
        self.longest = max(map(len, self.begun))
        self.byte_ids = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if self.model.is_byte(i)}
        self.unknown = self.model.unk_id()
        self.neighbours: dict[int, bool] = {}

    def joins(self, left: int, right: int) -> bool:
        key = left * len(self.texts) + right
        found = self.neighbours.get(key)
        if found is None:
            if len(self.neighbours) > 500_000:
                self.neighbours.clear()
            # A line break is no piece, so the pieces after it are those of the joint text alone.
            text = "\n" + (self.texts[left] + self.texts[right]).replace(SPACE, " ")
            found = self.neighbours[key] = self.model.encode(text)[-2:] == [left, right] and len(self.model.encode(text)) == len(self.model.encode("\n")) + 2
        return found

    def spelled(self, char: str) -> list[int]:
        """The byte pieces of a character that is no piece."""
        coded = [self.byte_ids.get(b) for b in char.encode("utf-8")]
        return [self.unknown] if None in coded else coded

    def forward(self, text: str, entries: list[State], stop: int) -> list[dict[int, tuple[int, int]]]:
        """For every position the pieces that can end there, each with the position and piece before it.

        ``text`` goes on beyond ``stop``, so that pieces may reach over it.
        """
        ends: list[dict[int, tuple[int, int]]] = [{} for _ in range(max(len(text), stop, *(o for _, o in entries)) + 1)]
        for piece, over in entries:
            ends[over][piece] = (-1, piece)
        get, joins = self.begun.get, self.joins
        for i in range(stop):
            lasts = ends[i]
            if not lasts:
                continue
            if text[i] not in self.begun or self.begun[text[i]] == FREE:
                ends[i + 1].setdefault(FREE, (i, min(lasts)))
            for j in range(i + 1, len(text) + 1):
                piece = get(text[i:j])
                if piece is None:
                    break
                if piece != FREE and piece not in ends[j]:
                    for last in lasts:
                        if last == FREE or joins(last, piece):
                            ends[j][piece] = (i, last)
                            break
        return ends

    def trace(self, text: str, ends: list[dict[int, tuple[int, int]]], position: int, piece: int) -> list[int]:
        """Ids of the path to a piece that ends at ``position``, without the piece it entered with."""
        out: list[int] = []
        while ends[position][piece][0] >= 0:
            before, last = ends[position][piece]
            out += [piece] if piece != FREE else self.spelled(text[before])[::-1]
            position, piece = before, last
        return out[::-1]

    def free(self, text: str) -> list[int]:
        """Ids of marked text that starts and ends free."""
        # A line break is no piece, so it keeps the mark that leads every text away from this one.
        lead = len(self.model.encode("\n"))
        return self.model.encode("\n" + text.replace(SPACE, " "))[lead:]

    def across(self, text: str, cut: int) -> list[State]:
        """All states that the pieces matching ``text`` can give at a cut within it."""
        if cut == 0 or UNIT_START.match(text, cut):
            return [(FREE, 0)]
        found = [(FREE, 0)] if self.begun.get(text[cut - 1], FREE) == FREE else []
        for i in range(max(0, cut - self.longest), cut):
            for j in range(cut, min(len(text), i + self.longest) + 1):
                piece = self.begun.get(text[i:j], FREE)
                if piece != FREE:
                    found.append((piece, j - cut))
        return found

    def moves(self, before: str, text: str, after: str) -> Moves:
        """The transfer matrix of a chunk between its neighbours' last and first characters."""
        starts = [m.start() for m in UNIT_START.finditer(text)]
        entries = self.across(before + text + after, len(before))
        if not starts:
            # One unit fills the chunk: every state at its start is followed to its end.
            return {e: dict.fromkeys(self._exits(text, after, [e]), 0.0) for e in entries}
        head = text[:starts[0]]
        exits = dict.fromkeys(self._exits(text[starts[-1]:], after, [(FREE, 0)]), 0.0)
        return {e: exits for e in entries if e[1] <= len(head) and self._ends(head, e) is not None}

    def _ends(self, head: str, entry: State) -> tuple[list[dict[int, tuple[int, int]]], int] | None:
        """How a unit that began before the chunk ends within it, from a given state."""
        ends = self.forward(head, [entry], len(head))
        return (ends, next(iter(ends[len(head)]))) if ends[len(head)] else None

    def _exits(self, text: str, after: str, entries: list[State]) -> list[State]:
        if not after or UNIT_START.match(text[-1:] + after, 1):
            after = ""
        ends = self.forward(text + after, entries, len(text))
        if not after:
            return [(FREE, 0)] if ends[len(text)] else []
        return [(piece, j - len(text)) for j in range(len(text), len(ends)) for piece in ends[j]]

    def chunk(self, text: str, after: str, entry: State, end: State) -> list[int]:
        """Ids of the pieces that start in a chunk, given the states at both ends."""
        starts = [m.start() for m in UNIT_START.finditer(text)]
        out: list[int] = []
        if starts:
            head = text[:starts[0]]
            ends, piece = self._ends(head, entry)
            out += self.trace(head, ends, len(head), piece)
            out += self.free(text[starts[0]:starts[-1]])
            text, entry = text[starts[-1]:], (FREE, 0)
        free = end == (FREE, 0) and (not after or UNIT_START.match(text[-1:] + after, 1))
        ends = self.forward(text if free else text + after, [entry], len(text))
        position = len(text) + end[1]
        return out + self.trace(text + after, ends, position, next(iter(ends[position])) if free else end[0])


def lattice(path: str) -> PieceLattice:
    return kept_for_stage(("lattice", path), lambda: PieceLattice(path))


def library(path: str) -> SentencePieceProcessor:
    return kept_for_stage(("library", path), lambda: SentencePieceProcessor(model_file=path))


def marked(text: str | None) -> str:
    """A text as the model sees it: led by a space, with spaces marked."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=2 << 20):
        ids = library(path).encode([t or "" for t in batch.column("text").to_pylist()], num_threads=1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                         ["doc_id", "piece_ids"])


def _cut(batches: Iterator[pa.RecordBatch], margin: int, chunk: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            text = marked(text)
            for number, at in enumerate(range(0, len(text), chunk)):
                yield pa.RecordBatch.from_pylist([{
                    "row": row, "number": number, "before": text[max(0, at - margin):at], "text": text[at:at + chunk],
                    "after": text[at + chunk:at + chunk + margin]}])


def _moves(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pieces = lattice(path)
    for batch in slices(batches, size=1 << 20):
        yield pa.RecordBatch.from_pylist([
            dict(zip(MOVE_COLUMNS.names, (r["row"], r["number"], *a, *b, score))) for r in batch.to_pylist()
            for a, row in pieces.moves(r["before"], r["text"], r["after"]).items() for b, score in row.items()],
            schema=MOVE_COLUMNS)


MOVE_COLUMNS = pa.schema([*((name, pa.int64()) for name in ("row", "number", "entry", "entry_over", "end", "end_over")),
                          ("score", pa.float64())])


def states_at_cuts(moves: pd.DataFrame) -> pd.DataFrame:
    """The states at both ends of every chunk of one document, from all its transfer matrices."""
    matrices: list[Moves] = [{} for _ in range(moves["number"].max() + 1)]
    for _, number, entry, over, end, end_over, score in moves.itertuples(index=False):
        matrices[number].setdefault((entry, over), {})[end, end_over] = score
    start = state = (FREE, 0)
    reached = list(accumulate(matrices, product, initial={start: {start: 0.0}}))
    out = []
    for number in reversed(range(len(matrices))):
        entry = max((s for s in reached[number][start] if state in matrices[number].get(s, {})),
                    key=lambda s: reached[number][start][s] + matrices[number][s][state])
        out.append((moves["row"].iloc[0], number, *entry, *state))
        state = entry
    return pd.DataFrame(out, columns=MOVE_COLUMNS.names[:-1])


def _trace(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pieces = lattice(path)
    for batch in slices(batches, size=1 << 20):
        ids = [pieces.chunk(r["text"], r["after"], (r["entry"], r["entry_over"]), (r["end"], r["end_over"]))
               for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("number"), pa.array(ids, pa.list_(pa.int32()))],
                                         ["row", "number", "ids"])


def encode_pieces(docs: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, piece_ids) of every (doc_id, text) row, as the model's library encodes the whole text.

    Null and empty texts have no ids; repeated rows stay.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text"), F.lit(0)) >= chunk
    short = docs.where(~giant).mapInArrow(partial(_encode, path=model_path), "doc_id bigint, piece_ids array<int>")
    # Stored, so that a row keeps its number.
    rows = materialize(docs.where(giant).withColumn("row", F.monotonically_increasing_id()), new_folder(spark, "giants"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    margin = lattice(model_path).longest
    chunks = materialize(rows.select("row", "text").mapInArrow(
        partial(_cut, margin=margin, chunk=chunk), "row bigint, number bigint, before string, text string, after string")
        .repartition(parts, "row", "number"), new_folder(spark, "chunks"))
    state = "entry bigint, entry_over bigint, end bigint, end_over bigint"
    cuts = (chunks.mapInArrow(partial(_moves, path=model_path), f"row bigint, number bigint, {state}, score double")
            .groupBy("row").applyInPandas(states_at_cuts, f"row bigint, number bigint, {state}"))
    traced = chunks.join(cuts, ["row", "number"]).mapInArrow(
        partial(_trace, path=model_path), "row bigint, number bigint, ids array<int>")
    whole = traced.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    return short.unionAll(rows.select("doc_id", "row").join(whole, "row").select(
        "doc_id", F.flatten("parts.ids").alias("piece_ids")))


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "piece_ids", size=1 << 19):
        texts = library(path).decode([ids or [] for ids in batch.column("piece_ids").to_pylist()], num_threads=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece_ids, text): the text of every row of ids; none for no ids."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(
        partial(_decode, path=model_path), "doc_id bigint, piece_ids array<int>, text string")
