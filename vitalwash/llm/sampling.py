"""Distinct random segmentations of texts with a SentencePiece vocabulary.

A text's segmentations are the paths through its lattice of pieces, with
probability in proportion to the product of piece weights.  The Gumbel top-k
trick draws ``k`` of them without replacement: give every path its
log-probability plus Gumbel noise and take the largest.  The noise is never
drawn for all paths.  A best-first search draws the largest value of a whole
set of paths, follows the path that has it, and splits what is left of the set
into one subset for each step of that path, whose largest values are drawn
below the known one.  The next segmentation lies in the best open subset.

Random numbers are hashes of the row's key and the place in the text, so a row
gets the same segmentations wherever and whenever it is processed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.tokens import tokenizer_file

SPACE = "▁"
#: Characters of text that are sampled together, unless one text has more.
TOGETHER = 1 << 17
#: Characters of cells whose lattices a task keeps for later texts.
KEPT = 1 << 20
#: Slots for pairs of characters that stand side by side in a piece.
PAIRS = 1 << 18
#: What a place is multiplied by before it is mixed with a seed.
PLACE = 0xD1342543DE82EF95


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on these 64 bits alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) * 2.0**-52 + 2.0**-54


def mark(seed: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
    """64 bits for a seed, place and draw."""
    # Both factors are odd, so no place or draw is lost when products overflow.
    return seed + place.astype(np.uint64) * np.uint64(PLACE) + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)


def uniform(seed: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the arguments alone."""
    return mixed(mark(seed, place, draw))


def slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The slots of pairs of characters; some pairs share one."""
    return (left * np.uint32(40503) + right) & np.uint32(PAIRS - 1)


@lru_cache(maxsize=1)
def model_of(path: str):
    """The SentencePiece model of this worker process."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


class Words(NamedTuple):
    """Lattices in a row: each one's first node, each node's first edge, and each
    edge's way to the next node (0 at the end of the lattice), piece, probability
    and, summed over the node's edges so far, cumulated probability."""

    start: np.ndarray
    first: np.ndarray
    hop: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    cum: np.ndarray

    def followed_by(self, more: Words) -> Words:
        """Both in a row.  Arrays are views of larger ones, so that most calls copy ``more`` alone."""
        nodes, edges = len(self.first), len(self.hop)
        out = []
        for old, new, shift in zip(self, more, (nodes, edges, 0, 0, 0, 0)):
            size, room = len(old) + len(new), old if old.base is None else old.base
            if len(room) < size:
                room = np.empty(2 * size, old.dtype)
                room[:len(old)] = old
            np.add(new, new.dtype.type(shift), out=room[len(old):size])
            out.append(room[:size])
        return Words(*out)


class Lattices:
    """Lattices of the cells of texts.  A cell ends where no piece can reach
    across: before a space, and between characters that no piece has side by
    side, such as most letters and marks.  So a text's lattice is that of its
    cells in a row, and a word has the same cell whatever marks follow it.  A
    piece's weight falls with its rank in the vocabulary, as frequencies of words
    do."""

    def __init__(self, path: str):
        self.model = m = model_of(path)
        self.bytes = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # A tree of the pieces' beginnings: (state, character) leads to a state.
        tree: dict[int, int] = {}
        ends: dict[int, int] = {}
        self.joined = np.zeros(PAIRS, bool)
        for i in range(m.get_piece_size()):
            piece, state = m.id_to_piece(i), 0
            if m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i) or SPACE in piece.lstrip(SPACE):
                continue
            for c in piece:
                state = tree.setdefault(state << 21 | ord(c), len(tree) + 1)
            ends[state] = i
            codes = np.frombuffer(piece.encode("utf-32-le"), "<u4")
            self.joined[slots(codes[:-1], codes[1:])] = True
        self.steps = np.array(sorted(tree))
        self.states = np.array([tree[k] for k in self.steps.tolist()])
        self.piece = np.full(len(tree) + 1, -1)
        self.piece[list(ends)] = list(ends.values())
        self.weight = np.array([1 / (10 - m.get_score(i)) if i >= 0 else 0.0 for i in self.piece.tolist()])
        self.number, self.words = Numbers(), None

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Position, length, piece and weight of every piece in the cells, longest first."""
        at, state, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            key = state << 21 | codes[at + length]
            k = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[k] == key
            at, state, length = at[hit], self.states[k[hit]], length + 1
            whole = self.piece[state] >= 0
            found.append((at[whole], np.full(np.count_nonzero(whole), length), self.piece[state[whole]], self.weight[state[whole]]))
            more = left[at] > length
            at, state = at[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*reversed(found)))

    def build(self, cells: list[bytes]) -> Words:
        """The lattices of cells, given in UTF-32.  Of a node's edges, the longest
        piece comes first.  Characters without a piece are spelled in bytes."""
        codes, size = np.frombuffer(b"".join(cells), "<u4").astype(np.int64), np.array([len(c) // 4 for c in cells])
        end = np.cumsum(size + 1) - 1
        node = np.arange(len(codes)) + np.repeat(np.arange(len(cells)), size)
        left = np.repeat(end, size) - node
        at, length, piece, weight = self._edges(codes, left)
        bare = np.ones(len(codes), bool)
        bare[at] = False
        bare = np.flatnonzero(bare)
        raw = [chr(c).encode() for c in codes[bare].tolist()]
        at, length = np.append(at, bare), np.append(length, np.ones(len(bare), np.int64))
        piece = np.append(piece, self.bytes[[r[0] for r in raw]] if raw else [])
        weight = np.append(weight, np.full(len(bare), 1e-6))

        order = np.argsort(at, kind="stable")
        at, length, piece, weight = at[order], length[order], piece[order].astype(np.int64), weight[order]
        own = node[at]
        to = own + length

        # Sums over all ways to the end, for all cells at once, from their ends.
        turn = left[at]
        order = np.argsort(turn.astype(np.uint16) if turn.max() < 1 << 16 else turn, kind="stable")
        source, target, weight, turn = own[order], to[order], weight[order], turn[order]
        first = np.flatnonzero(np.concatenate(([True], source[1:] != source[:-1])))
        count = np.diff(np.append(first, len(source)))
        # Totals are kept as total * 2**-scale, so long cells don't underflow.
        total, scale = np.ones(end[-1] + 1), np.zeros(end[-1] + 1, np.int32)
        turn = np.flatnonzero(np.diff(turn[first], prepend=0, append=0)).tolist()
        for low, high in zip(turn, turn[1:]):
            a, b = first[low], first[high] if high < len(first) else len(source)
            x = weight[a:b] * np.ldexp(total[target[a:b]], scale[source[a:b] + 1] - scale[target[a:b]])
            s, here = np.add.reduceat(x, first[low:high] - a), source[first[low:high]]
            weight[a:b] = x / np.repeat(s, count[low:high])
            shift = np.maximum(0, -np.frexp(s)[1])
            total[here], scale[here] = np.ldexp(s, shift), scale[here + 1] + shift
        share = np.empty(len(own))
        share[order] = weight

        # Nodes between the bytes of a character come after all others.
        more, spare = [], end[-1] + 1
        for edge, r in zip(np.searchsorted(own, node[bare]).tolist(), raw):
            after = to[edge]
            if len(r) > 1:
                to[edge] = spare + len(more)
                more += [(spare + len(more) + i, self.bytes[c]) for i, c in enumerate(r[1:], 1)]
                more[-1] = (after, more[-1][1])
        if more:
            own = np.append(own, np.arange(spare, spare + len(more)))
            to, piece = np.append(to, [m[0] for m in more]), np.append(piece, [m[1] for m in more])
            share = np.append(share, np.ones(len(more)))
        new = np.concatenate(([True], own[1:] != own[:-1]))
        cum, final = share.copy(), np.append(new[1:], True)
        some = np.flatnonzero(new & ~final) + 1
        while len(some):
            cum[some] += cum[some - 1]
            some = some[~final[some]] + 1
        cum[final] = 1
        count = np.bincount(own, minlength=spare + len(more))
        last = np.zeros(len(count), bool)
        last[end] = True
        hop = np.where(last[to], 0, to - own)
        return Words(end - size, np.cumsum(count) - count, hop.astype(np.int32), piece.astype(np.uint32), share, cum)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
        """The lattice of each cell of the texts, which are not empty; the first
        cell of each part, a word with the spaces before it; the first part of each
        text; and the lattices.  Those of earlier texts are kept while they are few."""
        if self.words and len(self.words.first) > KEPT:
            self.number, self.words = Numbers(), None
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        text = np.cumsum([0, *map(len, texts[:-1])])
        space = codes == ord(SPACE)
        part = space.copy()
        part[1:] &= ~space[:-1]
        part[text] = True
        cut = part.copy()
        cut[1:] |= ~self.joined[slots(codes[:-1], codes[1:])]
        cut = np.flatnonzero(cut)
        part = np.flatnonzero(part)
        cells = pa.Array.from_buffers(pa.large_binary(), len(cut), [
            None, pa.py_buffer(4 * np.append(cut, len(codes))), pa.py_buffer(codes)]).dictionary_encode()
        known = len(self.number)
        number = np.array([*map(self.number.__getitem__, cells.dictionary.to_numpy(zero_copy_only=False).tolist())])
        if len(self.number) > known:
            more = self.build(list(islice(self.number, known, None)))
            self.words = self.words.followed_by(more) if self.words else more
        return number[cells.indices.to_numpy()], np.searchsorted(cut, part), np.searchsorted(part, text), self.words


def _walk(words: Words, cells: np.ndarray, cell: np.ndarray, end: np.ndarray, node: np.ndarray, seed: np.ndarray, place: np.ndarray,
          draw: int) -> tuple[np.ndarray, np.ndarray]:
    """Random paths from ``node`` in ``cell`` up to the cell ``end``: the edges, path
    after path, and where each path begins among them."""
    own, bits, taken = np.arange(len(node)), mark(seed, place, draw), []
    length = np.zeros(len(node), np.int64)
    while len(own):
        u = mixed(bits + np.uint64((len(taken) << 32) * PLACE % 2**64))
        edge = words.first[node]
        past = np.flatnonzero(words.cum[edge] <= u)
        while len(past):
            edge[past] += 1
            past = past[words.cum[edge[past]] <= u[past]]
        taken.append((own, edge))
        hop = words.hop[edge]
        node = node + hop
        left = hop != 0
        over = np.flatnonzero(~left)
        cell[over] += 1
        length[own[over]] = len(taken)
        over = over[cell[over] < end[over]]
        node[over] = words.start[cells[cell[over]]]
        left[over] = True
        left = np.flatnonzero(left)
        own, bits, node, cell, end = own[left], bits[left], node[left], cell[left], end[left]
    begin = np.concatenate(([0], np.cumsum(length)))
    edges = np.empty(begin[-1], np.int64)
    for step, (own, edge) in enumerate(taken):
        edges[begin[own] + step] = edge
    return edges, begin


class Path(NamedTuple):
    """A known path that others leave from step ``start`` on: its edges and value, and
    the log mass before that step and the probability used up there."""

    edges: np.ndarray
    value: float
    start: int = 0
    before: float = 0.0
    used: float = 0.0


def _open_subsets(paths: list[Path], seeds: np.ndarray, share: np.ndarray, draw: int, keep: int) -> list[list[tuple]]:
    """For each path of another text, the best ``keep`` subsets that leave it at a step:
    value, edges, step, log mass before it, probability used up there."""
    size = np.array([len(p.edges) - p.start for p in paths])
    ends = np.cumsum(size)
    begin = ends - size
    spent = share[np.concatenate([p.edges[p.start:] for p in paths])]
    logs, mass = np.log(spent), np.empty(len(spent))
    for p, a, b in zip(paths, begin.tolist(), ends.tolist()):
        mass[a] = 0
        np.cumsum(logs[a:b - 1], out=mass[a + 1:b])
        mass[a:b] += p.before
    spent[begin] += [p.used for p in paths]
    rest = 1 - spent
    step = np.arange(len(spent)) + np.repeat([p.start for p in paths] - begin, size)
    some = np.flatnonzero(rest > 1e-12)
    noise = -np.log(uniform(np.repeat(seeds, size)[some], step[some], draw))
    late = noise / (np.exp(np.maximum(mass[some], -650)) * rest[some])
    found, cuts = [], np.searchsorted(some, np.append(begin, len(spent))).tolist()
    for p, a, b in zip(paths, cuts, cuts[1:]):
        best = np.argpartition(late[a:b], keep)[:keep] + a if b - a > keep else range(a, b)
        found.append([(-math.log(math.exp(-p.value) + late[i]), p.edges, int(step[some[i]]), float(mass[some[i]]), float(spent[some[i]]))
                      for i in best])
    return found


def sample_texts(lattices: Lattices, texts: list[str], keys: list, k: int) -> Iterator[tuple]:
    """``text number, rank, ids, log probability, value, inclusion`` of up to ``k``
    segmentations of each normalised text, best value first."""
    filled = [i for i, t in enumerate(texts) if t]
    for i in set(range(len(texts))).difference(filled):
        yield i, 0, np.empty(0, "<u4"), 0.0, 0.0, 1.0
    if not filled:
        return
    cells, part, first, words = lattices.of([texts[i] for i in filled])
    start, first_edge, hop, piece, share, _ = words
    part_end, parts = np.append(part[1:], len(cells)), np.append(first, len(part))
    text = np.repeat(np.arange(len(filled)), np.diff(parts))
    place = np.arange(len(part)) - first[text]
    seeds = np.array([xxhash.xxh64_intdigest(repr(keys[i])) for i in filled], np.uint64)
    # The best-first search over each text's segmentations: its open subsets and the paths found.
    subsets: list[list[tuple]] = [[] for _ in filled]
    found: list[list[tuple]] = [[] for _ in filled]
    for draw in range(k):
        # Where each text's next path leaves a known one; only what follows is drawn.
        turns, fresh = [], first.copy() if draw == 0 else parts[1:].copy()
        for t, choice in enumerate(subsets if draw else ()):
            if choice:
                value, old, step, before, used = choice.pop(0)
                gone = {int(p[step]) for p, _ in found[t] if len(p) > step and np.array_equal(p[:step], old[:step])}
                node = int(np.searchsorted(first_edge, old[step], "right")) - 1
                after = first_edge[node + 1] if node + 1 < len(first_edge) else len(share)
                choices = [e for e in range(first_edge[node], after) if e not in gone]
                weights = np.cumsum(share[choices])
                u = uniform(seeds[t:t + 1], np.array([step + (1 << 61)]), 2 * draw)[0]
                edge = choices[min(int(np.searchsorted(weights, u * weights[-1], "right")), len(choices) - 1)]
                cell = part[first[t]] + np.count_nonzero(hop[old[:step]] == 0)
                fresh[t] = np.searchsorted(part, cell, "right")
                turns.append((t, edge, value, old, step, before, used, node, cell))
        wanted = np.flatnonzero(np.arange(len(part)) >= fresh[text])
        edges, begin = _walk(words, cells, part[wanted], part_end[wanted], start[cells[part[wanted]]], seeds[text[wanted]], place[wanted],
                             2 * draw)
        bounds = begin[np.searchsorted(wanted, parts)].tolist()
        if draw == 0:
            values = -np.log(-np.log(uniform(seeds, np.full(len(seeds), 1 << 60), 1)))
            whose, paths = range(len(filled)), [Path(edges[a:b], v) for a, b, v in zip(bounds, bounds[1:], values.tolist())]
        elif turns:
            # From the turn to the end of its part.
            whose, edge, step, node, cell = (np.array([x[i] for x in turns]) for i in (0, 1, 4, 7, 8))
            goal, over = part_end[fresh[whose] - 1], hop[edge] == 0
            cell = cell + over
            inside = np.flatnonzero(cell < goal)
            node = np.where(over, start[cells[np.minimum(cell, len(cells) - 1)]], node + hop[edge])
            tails, begin = _walk(words, cells, cell[inside], goal[inside], node[inside], seeds[whose[inside]], (1 << 62) + step[inside],
                                 2 * draw)
            ends = begin[np.searchsorted(inside, np.arange(len(turns) + 1))].tolist()
            paths = [Path(np.concatenate((old[:step], [edge], tails[a:b], edges[bounds[t]:bounds[t + 1]])), value, step, before, used)
                     for (t, edge, value, old, step, before, used, *_), a, b in zip(turns, ends, ends[1:])]
        else:
            break
        for t, path, more in zip(whose, paths, _open_subsets(paths, seeds[whose], share, 2 * draw + 1, k)):
            subsets[t] = sorted(subsets[t] + more, key=lambda x: -x[0])[:k]
            found[t].append((path.edges, path.value))
    for t, i in enumerate(filled):
        rest = subsets[t][0][0] if subsets[t] else -math.inf
        for rank, (path, value) in enumerate(found[t]):
            log_prob = float(np.log(share[path]).sum())
            inclusion = -math.expm1(-math.exp(min(700.0, log_prob - rest))) if rest > -math.inf else 1.0
            yield i, rank, piece[path], log_prob, value, inclusion


@lru_cache(maxsize=1)
def lattices_of(path: str) -> Lattices:
    """The lattices of this worker process."""
    return Lattices(path)


def sampled_segmentations(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", *, k: int = 2) -> DataFrame:
    """Draw up to ``k`` distinct segmentations of every whole text.

    Returns ``key, rank`` (from 0), ``ids`` (little-endian unsigned 32-bit
    integers), ``log_prob``, ``score`` (with noise), ``inclusion``, the
    chance that the segmentation is among those drawn, given the best value left
    out, and ``restored``: whether the ids, decoded, give the text as the model
    normalises it.  NULL and empty texts have one, without ids; texts with fewer than
    ``k`` segmentations give all they have.  Rows with equal keys and texts get
    equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = lattices_of(model)
        for batch in batches:
            size = np.cumsum(np.asarray(pc.fill_null(pc.utf8_length(batch.column(1)), 0), np.int64))
            cuts = np.flatnonzero(np.diff(size // TOGETHER, prepend=0, append=-1))
            for a, b in zip([0, *cuts.tolist()], cuts.tolist()):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                texts = [lattices.model.normalize(t) if t else "" for t in part.column(1).to_pylist()]
                rows = list(zip(*sample_texts(lattices, texts, part.column(0).to_pylist(), k)))
                plain = [t.removeprefix(SPACE).replace(SPACE, " ") for t in texts]
                restored = [lattices.model.decode(ids.tolist()) == plain[i] for i, ids in zip(rows[0], rows[2])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows[0])), pa.array(rows[1], pa.int32()),
                     pa.array([x.astype("<u4").tobytes() for x in rows[2]], pa.binary()), *(pa.array(x, pa.float64()) for x in rows[3:]),
                     pa.array(restored)],
                    names=["id", "rank", "ids", "log_prob", "score", "inclusion", "restored"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"id {kind}, rank int, ids binary, log_prob double, score double, inclusion double, restored boolean")
    return found.withColumnRenamed("id", key)


def decoded(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that a column of ids stands for; NULL stays NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = model_of(model).decode
        for batch in batches:
            texts = [decode(np.frombuffer(x, "<u4").tolist()) if x is not None else None for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, rows.select("*").schema.add("decoded", "string"))


def document_segmentations(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, and whether each decodes to
    the document's normalised text (``restored``)."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    found = sampled_segmentations(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return found.withColumns({"n_pieces": F.octet_length("ids") / 4, "ids_crc32": F.crc32("ids")})
