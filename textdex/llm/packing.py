"""Packing documents into sequences of a fixed number of tokens.

A grouping genetic algorithm. An individual is a full set of sequences for the
pieces of an island. Crossover injects whole well-filled sequences of one
parent into another, takes out the sequences that hold one of their pieces
already, and places the displaced pieces anew by best fit.

The pieces are dealt to islands of a bounded size, one task each. Well-filled
sequences are final after an island's first run. All other pieces migrate:
they are dealt to new islands, together with an elite of the fillings found so
far, as lengths of pieces, from which the second run starts.
"""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.llm.tables import read_table, stored
from textdex.llm.words import mix

#: Tokens of a sequence.
CAPACITY = 2048
#: Pieces of an island.
ISLAND = 4000
POPULATION = 4
GENERATIONS = 8
#: A sequence filled to this share is well filled.
WELL_FILLED = 0.999
#: Fillings that islands pass on.
ELITE = 500

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space (as SPLIT knows it) too long for that pattern's backtracking.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_coding(ranks_file: str, special: str = "<|endoftext|>") -> tiktoken.Encoding:
    """A tokenizer from a file of ranked byte strings. The special string has
    the id after the last rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={special: len(ranks)})


def token_ids(coding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text. Long runs of white space go past the split
    pattern, which would take them whole but for a last character before more text."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coding.encode(text[at : run.start()], allowed_special="all")
        ids += coding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + coding.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize the whole texts and cut those that are too long: ``(doc_id,
    piece, start, length, ids_crc32, deal)``.

    ``end_id`` ends each document; a null text is that id alone. All pieces
    after the first are ``capacity`` long. ``deal`` is a random number that
    differs between repeated rows. ``ranks_file`` must be readable on every
    executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = byte_coding(ranks_file)
        row = random.SystemRandom().getrandbits(63)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*token_ids(coding, text or ""), end_id], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), row + len(rows)))
            columns = list(zip(*rows)) or [[]] * 6
            deal = mix(np.array(columns[5], dtype=np.uint64)).view(np.int64)
            row += len(rows)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)] + [pa.array(deal)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "deal"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, deal long")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens:
    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one
    row per piece. ``start`` is the piece's place in its document, ``offset``
    that in its sequence. Repeated rows are packed as often as they occur."""
    return pack_pieces(stored(token_pieces(docs, ranks_file, capacity), "token-pieces"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack stored pieces with the columns of :func:`token_pieces`."""
    first = stored(_run_islands(pieces, capacity, 0, []), "packed")
    good = F.col("filled") >= WELL_FILLED * capacity
    fillings = first.where(good).groupBy("sequence_id").agg(F.array_sort(F.collect_list("length")).alias("lengths"))
    elite = fillings.where(F.size("lengths") > 1).groupBy("lengths").count().orderBy(F.desc("count"), "lengths").limit(ELITE)
    migrating = first.where(~good).select(pieces.columns)
    second = _run_islands(migrating, capacity, 1, [row["lengths"] for row in elite.collect()])
    return first.where(good).unionByName(second).drop("deal", "filled")


def _run_islands(pieces: DataFrame, capacity: int, run: int, elite: list[list[int]]) -> DataFrame:
    islands = max(1, -(-pieces.count() // ISLAND))

    def evolve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["deal"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        best = evolve_packing(lengths.tolist(), capacity, elite, seed=int(rows["island"].iloc[0]))
        order = np.array([i for s in best for i in s])
        counts = np.array([len(s) for s in best])
        rows = rows.iloc[order]
        ends = np.cumsum(rows["length"].to_numpy())
        starts = ends - rows["length"].to_numpy()
        firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        filled = np.add.reduceat(rows["length"].to_numpy(), firsts)
        number = (rows["island"].to_numpy() * 2 + run) * ISLAND * 16 + np.repeat(np.arange(len(best)), counts)
        return rows.assign(
            sequence_id=number, offset=starts - np.repeat(starts[firsts], counts), filled=np.repeat(filled, counts)
        ).drop(columns="island")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, deal long, sequence_id long, offset long, filled long"
    # Another hash in each run, so that pieces meet others than before.
    island = F.pmod(F.xxhash64("deal", F.lit(run)), F.lit(islands))
    return pieces.withColumn("island", island).groupBy("island").applyInPandas(evolve, schema)


class Packing:
    """Sequences that are being filled, found by the room they have left."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.sequences: dict[int, list[int]] = {}
        self._rooms: dict[int, set[int]] = defaultdict(set)
        self._open = 0  # bit r: there is a sequence with room r
        self._next = 0

    def add(self, pieces: list[int], room: int | None = None) -> None:
        room = self.capacity - sum(self.lengths[i] for i in pieces) if room is None else room
        self.sequences[self._next] = pieces
        self._rooms[room].add(self._next)
        self._open |= 1 << room
        self._next += 1

    def place(self, piece: int) -> None:
        """Put a piece where it leaves the least room."""
        length = self.lengths[piece]
        fitting = self._open >> length
        if not fitting:
            self.add([piece], self.capacity - length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self._rooms[room].pop()
        if not self._rooms[room]:
            self._open ^= 1 << room
        self.sequences[sequence].append(piece)
        self._rooms[room - length].add(sequence)
        self._open |= 1 << (room - length)


def best_fit(lengths: Sequence[int], capacity: int, fixed: list[list[int]], rest: list[int]) -> list[list[int]]:
    """Keep the fixed sequences and place the rest, longest first."""
    packing = Packing(lengths, capacity)
    for pieces in fixed:
        packing.add(list(pieces))
    for piece in sorted(rest, key=lambda i: -lengths[i]):
        packing.place(piece)
    return list(packing.sequences.values())


def evolve_packing(lengths: list[int], capacity: int, elite: list[list[int]] = (), seed: int = 0) -> list[list[int]]:
    """The best packing found, as lists of positions in ``lengths``. Never
    worse than best fit of the pieces in descending order."""
    rng = random.Random(seed)
    everything = list(range(len(lengths)))

    def fill(sequence: list[int]) -> int:
        return sum(lengths[i] for i in sequence)

    def fitness(packing: list[list[int]]) -> tuple[int, int]:
        return -len(packing), sum(fill(s) ** 2 for s in packing)

    def cross(one: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        well = [s for s in other if fill(s) >= WELL_FILLED * capacity]
        injected = rng.sample(well, len(well) // 2)
        taken = {i for s in injected for i in s}
        kept = [s for s in one if taken.isdisjoint(s)]
        placed = taken.union(*kept)
        return best_fit(lengths, capacity, injected + kept, [i for i in everything if i not in placed])

    population = [best_fit(lengths, capacity, [], everything)]
    least = -(-sum(lengths) // capacity)
    if len(population[0]) > least:
        for _ in range(POPULATION - 1):
            population.append(_from_fillings(lengths, capacity, elite, everything, rng))
        for _ in range(GENERATIONS):
            population.sort(key=fitness, reverse=True)
            if len(population[0]) == least:
                break
            one, other = population[0], rng.choice(population[1:])
            population[-1] = cross(*((one, other) if rng.random() < 0.5 else (other, one)))
    return max(population, key=fitness)


def _from_fillings(lengths: list[int], capacity: int, elite: list[list[int]], everything: list[int], rng: random.Random) -> list[list[int]]:
    """A new individual: known good fillings as far as pieces of their lengths
    are there, a few sequences of random pieces, best fit for the rest."""
    by_length = defaultdict(list)
    for i in rng.sample(everything, len(everything)):
        by_length[lengths[i]].append(i)
    fixed = []
    for filling in rng.sample(elite, len(elite)):
        while all(len(by_length[x]) >= filling.count(x) for x in filling):
            fixed.append([by_length[x].pop() for x in filling])
    rest = [i for pieces in by_length.values() for i in pieces]
    rng.shuffle(rest)
    early, late = rest[: len(rest) // 4], rest[len(rest) // 4 :]
    packing = Packing(lengths, capacity)
    for pieces in fixed:
        packing.add(pieces)
    for piece in early:
        packing.place(piece)
    for piece in sorted(late, key=lambda i: -lengths[i]):
        packing.place(piece)
    return list(packing.sequences.values())


def pack_all_documents(spark, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the ``documents`` into sequences of 2048 tokens. ``tokenizers`` is
    the folder of public vocabularies, by default that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
