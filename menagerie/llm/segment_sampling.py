"""Encode texts into subword pieces, with sampled segmentations, and decode them.

The pieces of a SentencePiece model span a lattice over each text. Gumbel noise
on the log-probability of every path makes the k best perturbed paths a sample
of k distinct segmentations without replacement. An A* search finds them without
listing paths: a set of paths is known by its total mass, from which the best
perturbed score within it can be drawn directly. The search takes the set with
the best score, draws the path that has it, and splits the rest of the set by
the first place at which a path differs.

The lattice is a chain of units, mostly words with the spaces before them. The text
is cut only between characters that stand side by side in no piece, so no piece
crosses a unit's end. New units of a group of texts are segmented together; those over
``UNIT_CHARS``, or with characters in no piece, one by one and summed on a logarithmic
scale, in time and memory linear in their length.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from bisect import bisect_left
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from menagerie.llm.piece_lattice import Lattices, Paths, PieceTree

SPACE_MARK = "▁"
UNIT_CHARS = 24
CACHE_BYTES = 160_000_000
LIKELY = 1e-3
OUTPUT_TOKENS = 2_000_000
GROUP_CHARS = 500_000
UNITS_AT_ONCE = 10_000
OTHERS_AT_ONCE = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with plain spaces, their relative weights, and the ids of the 256 byte pieces.

    ``tree`` finds the pieces that start at a place character by character: each entry
    has the weight and id of the piece that ends there, or 0 and -1, and what may follow.
    """

    ids: dict[str, int]
    tree: dict[str, list]
    byte_ids: list[int]
    byte_weight: float


def load_vocabulary(model_file: str, sharpness: float) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram models score pieces by log-probability. BPE models score them by merge
    rank r, which becomes a Zipf weight 1 / (r + 1). ``sharpness`` is the power that
    weights are raised to: the higher, the closer samples stay to the best path.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    scores = [model.get_score(i) for i in range(size)]
    ranked = all(s == int(s) for s in scores)
    ids, weights, byte_ids = {}, {}, [0] * 256
    for i, score in enumerate(scores):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece.replace(SPACE_MARK, " ")
            ids[piece] = i
            weights[piece] = (1 / (1 - score) if ranked else math.exp(score)) ** sharpness
    tree: dict[str, list] = {}
    for piece, i in ids.items():
        level = tree
        for char in piece:
            entry = level.setdefault(char, [0.0, -1, {}])
            level = entry[2]
        entry[:2] = weights[piece], i
    return Vocabulary(ids, tree, byte_ids, min(weights.values()))


Path = tuple[int, ...]


def joined_runs(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The runs ``values[ends[n] : ends[n + 1]]`` of all ``numbers``, one after the other."""
    begins = ends[numbers]
    sizes = ends[numbers + 1] - begins
    through = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(begins - through + sizes, sizes)]


class PathTable:
    """Segmentations of units by number, in flat arrays: token ids, log-probabilities, numbers of ways."""

    def __init__(self) -> None:
        self.tokens, self.ends = array("i"), array("q", [0])
        self.log_shares, self.ways = array("d"), array("d")

    def add(self, path: Path, log_share: float, ways: float = 0.0) -> int:
        """The number of a new entry; ``ways`` counts its unit's segmentations, where known."""
        self.tokens.extend(path)
        self.ends.append(len(self.tokens))
        self.log_shares.append(log_share)
        self.ways.append(ways)
        return len(self.ways) - 1

    def add_all(self, paths: Paths, ways: np.ndarray) -> range:
        """The numbers of new entries."""
        begin = len(self.ways)
        used = paths.ids >= 0
        self.tokens.frombytes(paths.ids[used].tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(used.sum(axis=1))).astype(np.int64).tobytes())
        self.log_shares.frombytes(np.log(paths.share).tobytes())
        self.ways.frombytes(ways.tobytes())
        return range(begin, len(self.ways))

    def path(self, number: int) -> Path:
        return tuple(self.tokens[self.ends[number] : self.ends[number + 1]])

    def logs(self, numbers: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.log_shares, np.float64)[numbers]

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """Token ids of the entries, one after the other."""
        return joined_runs(np.frombuffer(self.tokens, np.int32), np.frombuffer(self.ends, np.int64), numbers)

    @property
    def bytes(self) -> int:
        return 4 * len(self.tokens) + 24 * len(self.ways)


@dataclass
class Lattice:
    """Sampling of unit segmentations under a vocabulary.

    ``numbers`` maps each unit met to the number of its best segmentation in ``paths``;
    ``others`` maps that to the likely other ones, once one of them was needed.
    """

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        self.tree = PieceTree(self.vocabulary.tree)
        self.edges = lru_cache(maxsize=1_000)(self._edges)
        self.sums = lru_cache(maxsize=16)(self._sums)
        pairs = {pair for piece in self.vocabulary.ids for pair in zip(piece, piece[1:])}
        # Per character its row or column in ``joined``; 0 stands for all that no piece joins.
        self.left, self.right = (np.zeros(0x110000, np.uint16) for _ in range(2))
        for table, chars in ((self.left, {a for a, _ in pairs}), (self.right, {b for _, b in pairs})):
            table[[ord(c) for c in sorted(chars)]] = range(1, len(chars) + 1)
        self.joined = np.zeros((int(self.left.max()) + 1, int(self.right.max()) + 1), bool)
        for a, b in pairs:
            self.joined[self.left[ord(a)], self.right[ord(b)]] = True
        self.forget()

    def forget(self) -> None:
        """Start without known units."""
        self.numbers: dict[str, int] = {}
        self.paths = PathTable()
        self.others: dict[int, list[tuple[float, int]]] = {}
        self.text_bytes = 0

    def make_room(self) -> None:
        """Forget all units if they take over ``CACHE_BYTES``; numbers given before are void then."""
        if self.text_bytes + self.paths.bytes > CACHE_BYTES:
            self.forget()

    def cut(self, text: str) -> list[str]:
        """The text's units: cut wherever no piece has both characters side by side."""
        names, (units,) = self.units([text])
        return [names[i] for i in units.tolist()]

    def units(self, texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
        """The distinct units of all texts, and for each text its units' places among these."""
        whole = "".join(texts)
        if not whole:
            return [], [np.empty(0, np.int64)] * len(texts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.cumsum([0, *map(len, texts)])
        cuts = np.ones(len(codes) + 1, bool)
        cuts[1:-1] = ~self.joined[self.left[codes[:-1]], self.right[codes[1:]]]
        cuts[edges] = True
        cuts = np.flatnonzero(cuts)
        begins, sizes = cuts[:-1], np.diff(cuts)
        # Equal units have equal sums over their characters, each scrambled with its place.
        marks = (np.arange(len(codes)) - np.repeat(begins, sizes)).astype(np.uint64)
        marks <<= np.uint64(21)
        marks += codes
        for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
            marks *= np.uint64(factor)
            marks ^= marks >> np.uint64(31)
        _, first, which = np.unique(np.add.reduceat(marks, begins), return_index=True, return_inverse=True)
        model = first[which]
        if (sizes[model] != sizes).any() or (codes[np.arange(len(codes)) + np.repeat(begins[model] - begins, sizes)] != codes).any():
            first = which = np.arange(len(begins))  # unequal units with equal sums: keep all apart
        names = [whole[i:j] for i, j in zip(begins[first].tolist(), cuts[first + 1].tolist())]
        bounds = np.searchsorted(begins, edges).tolist()
        return names, [which[i:j] for i, j in zip(bounds, bounds[1:])]

    def _bytes(self, char: str) -> tuple[Path, float]:
        codes = char.encode("utf-8", "surrogatepass")
        return tuple(self.vocabulary.byte_ids[b] for b in codes), self.vocabulary.byte_weight ** len(codes)

    def learn(self, texts: Iterable[str]) -> None:
        """Find the best segmentation of each unit not met before and count all."""
        new = sorted(set(texts).difference(self.numbers), key=len, reverse=True)
        self.text_bytes += sum(200 + 4 * len(text) for text in new)
        short = bisect_left(new, -UNIT_CHARS, key=lambda text: -len(text))
        for begin in range(short, len(new), UNITS_AT_ONCE):
            some = new[begin : begin + UNITS_AT_ONCE]
            lattices = Lattices(self.tree, some)
            best, _ = lattices.best()
            numbers = self.paths.add_all(best, lattices.ways[lattices.starts[best.text]])
            self.numbers.update(zip([some[i] for i in best.text.tolist()], numbers))
        for text in new:
            if text not in self.numbers:
                self.numbers[text] = self._long_unit(text)

    def learn_others(self, texts: Iterable[str]) -> None:
        """Find the likely segmentations but the best of known units, where there are any."""
        new = sorted({text for text in texts if len(text) <= UNIT_CHARS}, key=len, reverse=True)
        for begin in range(0, len(new), OTHERS_AT_ONCE):
            some = new[begin : begin + OTHERS_AT_ONCE]
            lattices = Lattices(self.tree, some)
            likely = lattices.likely(LIKELY)
            entries = list(zip(likely.share.tolist(), self.paths.add_all(likely, np.zeros(len(likely.text)))))
            ends = np.searchsorted(likely.text, np.arange(len(some) + 1)).tolist()
            for text, i, j in zip(some, ends, ends[1:]):
                if i < j:
                    self.others[self.numbers[text]] = entries[i:j]
            self.text_bytes += 150 * (len(some) + len(entries))

    def _steps(self, text: str, i: int) -> list[tuple[int, Path, float]]:
        """(end, ids, weight) of every piece that starts at ``i``."""
        found, level = [], self.vocabulary.tree
        for j in range(i + 1, len(text) + 1):
            entry = level.get(text[j - 1])
            if entry is None:
                break
            w, piece, level = entry
            if w:
                found.append((j, (piece,), w))
        return found or [(i + 1, *self._bytes(text[i]))]

    def _sums(self, text: str) -> tuple[array, array, array, array]:
        """Per start: log-mass and number of the segmentations of the rest, and the best one's log-weight and first end."""
        n = len(text)
        mass, ways, top, ends = array("d", bytes(8 * n + 8)), array("d", bytes(8 * n + 8)), array("d", bytes(8 * n + 8)), array("q", bytes(8 * n + 8))
        ways[n] = 1.0
        for i in range(n - 1, -1, -1):
            steps = self._steps(text, i)
            mass[i] = mass[i + 1] + math.log(sum(w * math.exp(mass[j] - mass[i + 1]) for j, _, w in steps))
            ways[i] = min(sum(ways[j] for j, _, _ in steps), 1e300)
            top[i], ends[i] = max((math.log(w) + top[j], j) for j, _, w in steps)
        return mass, ways, top, ends

    def _long_unit(self, text: str) -> int:
        mass, ways, top, ends = self.sums(text)
        best, i = [], 0
        while i < len(text):
            piece = self.vocabulary.ids.get(text[i : ends[i]])
            best += self._bytes(text[i])[0] if piece is None else (piece,)
            i = ends[i]
        return self.paths.add(tuple(best), 0.0 if ways[0] == 1 else min(top[0] - mass[0], 0.0), ways[0])

    def _draw_long(self, text: str, excluded: dict[Path, float], rng: np.random.Generator) -> tuple[Path, float]:
        """As ``draw``, with probabilities relative to the path so far."""
        mass, ways, _, _ = self.sums(text)
        path, log_share, i = [], 0.0, 0
        barred = list(excluded.items())
        while i < len(text):
            options = []
            for j, codes, w in self._steps(text, i):
                chance = w * math.exp(mass[j] - mass[i])
                same = [(p, s) for p, s in barred if p[len(path) : len(path) + len(codes)] == codes]
                left = max(chance - sum(s for _, s in same), 1e-12 * chance) if ways[j] > len(same) else 0.0
                options.append((left, chance, j, codes, same))
            u = rng.random() * sum(o[0] for o in options)
            for left, chance, j, codes, same in options:
                if left:
                    taken = chance, j, codes, same
                    u -= left
                    if u < 0:
                        break
            chance, i, codes, same = taken
            path += codes
            log_share += math.log(chance)
            barred = [(p, s / chance) for p, s in same]
        return tuple(path), log_share

    def _edges(self, text: str) -> list[list[tuple[int, Path, float, float]]]:
        """Per start: (end, ids, weight, weight times the mass of what may follow)."""
        n = len(text)
        mass, out = [0.0] * n + [1.0], [[]] * n
        for i in range(n - 1, -1, -1):
            out[i] = [(j, codes, w, w * mass[j]) for j, codes, w in self._steps(text, i)]
            mass[i] = sum([e[3] for e in out[i]])
        return out

    def other(self, text: str, best: int, rng: np.random.Generator) -> int:
        """Number of a segmentation of one unit, drawn among all but the best."""
        best_share = math.exp(self.paths.log_shares[best])
        if len(text) > UNIT_CHARS:
            return self.paths.add(*self._draw_long(text, {self.paths.path(best): best_share}, rng))
        likely = self.others.get(best)
        if likely is None:
            found = self._likely(text, self.paths.path(best))
            likely = self.others[best] = [(share, self.paths.add(path, math.log(share))) for path, share in found.items()]
            self.text_bytes += 150 * (1 + len(likely))
        u = rng.random() * (1.0 - best_share)
        for share, number in likely:
            u -= share
            if u < 0:
                return number
        if len(likely) + 1 == self.paths.ways[best]:
            return number
        excluded = {self.paths.path(best): best_share} | {self.paths.path(number): share for share, number in likely}
        return self.paths.add(*self.draw(text, excluded, rng))

    def _likely(self, text: str, best: Path) -> dict[Path, float]:
        """Every segmentation but the best with at least ``LIKELY`` of the unit's mass, and perhaps more."""
        edges = self.edges(text)
        whole = sum(e[3] for e in edges[0])
        found, least, open_paths = {}, LIKELY * whole, [(0, (), 1.0)]
        while open_paths:
            i, path, weight = open_paths.pop()
            if i == len(text):
                found[path] = weight / whole
                continue
            open_paths += [(j, path + codes, weight * w) for j, codes, w, mass in edges[i] if weight * mass >= least]
        found.pop(best, None)
        if not found:
            path, log_share = self.draw(text, {best: 1.0 - 1e-12}, np.random.default_rng(0))
            found[path] = math.exp(log_share)
        return dict(sorted(found.items(), key=lambda e: -e[1]))

    def draw(self, text: str, excluded: dict[Path, float], rng: np.random.Generator) -> tuple[Path, float]:
        """A segmentation of one unit, and its log-probability, drawn among those not excluded.

        ``excluded`` maps segmentations to their probabilities; at least one other exists.
        """
        if len(text) > UNIT_CHARS:
            return self._draw_long(text, excluded, rng)
        edges = self.edges(text)
        whole = sum(e[3] for e in edges[0])
        path, weight, i = (), 1.0, 0
        barred = {p: s * whole for p, s in excluded.items()}
        while i < len(text):
            options = []
            for j, codes, w, mass in edges[i]:
                start = path + codes
                taken = [s for p, s in barred.items() if p[: len(start)] == start]
                left = weight * mass - sum(taken)
                if start in barred and j == len(text) or taken and left <= 1e-12 * weight * mass and not self._open(text, j, start, barred):
                    left = 0.0
                elif taken:
                    left = max(left, 1e-12 * weight * mass)
                options.append(left)
            u = rng.random() * sum(options)
            k = 0
            while k < len(options) - 1 and u >= options[k]:
                u -= options[k]
                k += 1
            while not options[k]:
                k -= 1
            i, codes, w, _ = edges[i][k]
            path, weight = path + codes, weight * w
            barred = {p: s for p, s in barred.items() if p[: len(path)] == path}
        return path, math.log(weight / whole)

    def _open(self, text: str, i: int, path: Path, barred: dict[Path, float]) -> bool:
        """Whether some segmentation that goes on from ``path`` is not barred."""
        if i == len(text):
            return path not in barred
        return any(self._open(text, j, path + codes, barred) for j, codes, _, _ in self.edges(text)[i])


@lru_cache(maxsize=1)
def shared_lattice(model_file: str, sharpness: float) -> Lattice:
    """One lattice per Python worker, so that units stay known from task to task."""
    return Lattice(load_vocabulary(model_file, sharpness))


@dataclass
class Sample:
    """One segmentation: token ids, log-probability, perturbed score and chance of inclusion."""

    ids: np.ndarray
    log_prob: float
    score: float
    inclusion: float = 1.0


@dataclass
class _Region:
    """Paths that follow ``base`` up to unit ``at`` and differ there from all ``excluded``."""

    score: float
    base: np.ndarray
    at: int
    excluded: dict[Path, float]


def _truncated(places: np.ndarray, ceiling: float, rng: np.random.Generator) -> np.ndarray:
    """Gumbel draws at log-masses ``places``, given that none is above ``ceiling``."""
    with np.errstate(over="ignore", divide="ignore"):
        free = places - np.log(rng.exponential(size=len(places)))
        return -np.logaddexp(-free, -ceiling)


def sample_segmentations(text: str, lattice: Lattice, k: int, rng: np.random.Generator) -> list[Sample]:
    """Up to ``k`` distinct segmentations of ``text``, best perturbed score first.

    Fewer come back only if the text has fewer. ``inclusion`` is the chance that a
    segmentation's score exceeds the first score left out: dividing by it makes sums
    over the sample unbiased.
    """
    return sample_texts([text], lattice, k, [rng])[0]


def sample_texts(texts: list[str], lattice: Lattice, k: int, rngs: list[np.random.Generator]) -> list[list[Sample]]:
    """``sample_segmentations`` of each text; what units they need to know is found for all together."""
    lattice.make_room()
    names, units = lattice.units([" " + text if text else "" for text in texts])
    lattice.learn(names)
    numbers = np.fromiter(map(lattice.numbers.__getitem__, names), np.int64, len(names))
    named = dict(zip(numbers.tolist(), names))
    found: list[list[Sample]] = [[] for _ in texts]
    running = {i: _sampling(numbers[own], named, lattice, k, rng) for i, (own, rng) in enumerate(zip(units, rngs))}
    while running:
        wanted: set[str] = set()
        for i, steps in list(running.items()):
            try:
                wanted.update(next(steps))
            except StopIteration as end:
                found[i] = end.value
                del running[i]
        lattice.learn_others(wanted)
    return found


def _sampling(
    best: np.ndarray, names: dict[int, str], lattice: Lattice, k: int, rng: np.random.Generator
) -> Generator[list[str], None, list[Sample]]:
    """Sample the text whose units have the numbers ``best``; yields units whose other segmentations are needed next."""
    if not len(best):
        return [Sample(np.empty(0, np.int32), 0.0, 0.0)]
    table = lattice.paths
    best_share = np.exp(table.logs(best))

    def complete(region: _Region) -> Generator[list[str], None, np.ndarray]:
        """Draw the region's best path: units after ``at`` are free."""
        start = region.at + 1
        paths = np.concatenate([region.base[:start], best[start:]])
        if region.excluded:
            paths[region.at] = table.add(*lattice.draw(names[int(best[region.at])], region.excluded, rng))
        changed = np.flatnonzero(rng.random(len(best) - start) >= best_share[start:]) + start
        numbers = best[changed].tolist()
        yield [names[number] for number in numbers if number not in lattice.others]
        if numbers:
            paths[changed] = [lattice.other(names[number], number, rng) for number in numbers]
        return paths

    found: list[Sample] = []
    regions = [_Region(float(-np.log(rng.exponential())), best[:0], -1, {})]
    while regions and len(found) < k:
        region = max(regions, key=lambda r: r.score)
        regions.remove(region)
        paths = yield from complete(region)
        logs = table.logs(paths)
        found.append(Sample(table.joined(paths), float(logs.sum()), region.score))
        first = max(region.at, 0)
        shares = np.exp(logs[first:])
        barred = shares.copy()
        if region.excluded:
            barred[0] += sum(region.excluded.values())
        rest = np.where(barred < 1.0, np.maximum(1.0 - barred, 1e-15), 0.0)
        if region.excluded:
            rest[0] = max(1.0 - barred[0], 1e-15) if table.ways[best[first]] > len(region.excluded) + 1 else 0.0
        with np.errstate(divide="ignore"):
            masses = np.concatenate([[0.0], np.cumsum(logs)])[first:-1] + np.log(rest)
        scores = _truncated(masses, region.score, rng)
        # Only the best of these sets can still be taken or set the threshold.
        wanted = k + 1 - len(found)
        for i in np.argpartition(-scores, wanted)[:wanted] if len(scores) > wanted else range(len(scores)):
            if rest[i] > 0:
                excluded = {**(region.excluded if i == 0 else {}), table.path(paths[first + i]): float(shares[i])}
                regions.append(_Region(float(scores[i]), paths, int(first + i), excluded))
    if regions:
        threshold = max(r.score for r in regions)
        for s in found:
            s.inclusion = float(-np.expm1(-math.exp(min(s.log_prob - threshold, 700.0))))
    return found


class PieceBytes:
    """What each token id stands for, in UTF-8."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        table = {i: piece.encode() for piece, i in vocabulary.ids.items()}
        table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        pieces = [table.get(i, b"") for i in range(max(table) + 1)]
        self.values = np.frombuffer(b"".join(pieces), np.uint8)
        self.ends = np.cumsum([0, *map(len, pieces)])

    def joined(self, ids: np.ndarray) -> bytes:
        """The text of token ids, without the space that encoding puts before it."""
        return joined_runs(self.values, self.ends, ids)[1:].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; undoes any segmentation of it."""
        return self.joined(ids).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def shared_pieces(model_file: str) -> PieceBytes:
    """What each token id stands for, read once per Python worker."""
    return PieceBytes(load_vocabulary(model_file, 1.0))


def _sampled(keys: list[int], texts: pa.Array, lattice: Lattice, k: int) -> Iterator[list[Sample]]:
    """The samples of each text, seeded by its key, in groups of ``GROUP_CHARS`` or one longer text."""
    group, rngs, chars = [], [], 0
    for key, text in zip(keys, texts):
        group.append(text.as_py() or "")
        rngs.append(np.random.Generator(np.random.PCG64(xxhash.xxh64_intdigest(str(key)))))
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield from sample_texts(group, lattice, k, rngs)
            group, rngs, chars = [], [], 0
    yield from sample_texts(group, lattice, k, rngs)


def encode_samples(
    docs: DataFrame,
    model_file: str,
    k: int = 2,
    sharpness: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed_cols: tuple[str, ...] = (),
    carried_cols: tuple[str, ...] = (),
    decoded: bool = False,
) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations for each document.

    One row per document and sample: ``id_col``, ``carried_cols`` as they are,
    ``sample`` (from 1, best perturbed score first), ``ids``, ``log_prob``, ``score``
    and ``inclusion``. The draw depends on ``seed`` and ``seed_cols`` only, by default
    the id, so reruns agree, and rows that repeat these get equal samples. NULL counts
    as the empty text, which has one segmentation without pieces. Other columns of
    ``docs`` are ignored. ``decoded`` adds ``text_sha256``, the digest of the text that
    the row's ids decode to. ``model_file`` must be readable on every machine.
    """
    key = F.xxhash64(F.lit(seed), *(seed_cols or (id_col,)))
    names = [id_col, *carried_cols]
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(names)])
    measured = ("log_prob", "score", "inclusion")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(model_file, sharpness)
        pieces = shared_pieces(model_file) if decoded else None
        for batch in source:
            at, rank, samples, digests, tokens = [], [], [], [], 0

            def packed() -> pa.RecordBatch:
                ends = np.cumsum([0, *(len(s.ids) for s in samples)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([s.ids for s in samples])))
                columns = [batch.column(2 + i).take(pa.array(at, pa.int64())) for i in range(len(names))]
                columns += [pa.array(rank, pa.int32()), ids]
                columns += [pa.array([getattr(s, name) for s in samples], pa.float64()) for name in measured]
                columns += [pa.array(digests, pa.string())] if decoded else []
                for values in (at, rank, samples, digests):
                    values.clear()
                return pa.RecordBatch.from_arrays(columns, names=schema.names)

            for i, drawn in enumerate(_sampled(batch.column(0).to_pylist(), batch.column(1), lattice, k)):
                at += [i] * len(drawn)
                rank += range(1, len(drawn) + 1)
                samples += drawn
                if decoded:
                    digests += [hashlib.sha256(pieces.joined(s.ids)).hexdigest() for s in drawn]
                tokens += sum(len(s.ids) for s in drawn)
                if tokens > OUTPUT_TOKENS:
                    yield packed()
                    tokens = 0
            if samples:
                yield packed()

    schema = StructType([f for f in rows.schema.fields if f.name.startswith("kept_")])
    schema = schema.add("sample", IntegerType()).add("ids", ArrayType(IntegerType()))
    for name in (*measured, *(["text_sha256"] if decoded else [])):
        schema = schema.add(name, "string" if name == "text_sha256" else "double")
    return rows.mapInArrow(batches, schema).withColumnsRenamed({f"kept_{i}": c for i, c in enumerate(names)})


def decode_samples(samples: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that each row of token ids stands for: ``id_col`` and ``text``."""
    pieces = PieceBytes(load_vocabulary(model_file, 1.0))
    rows = samples.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [pieces.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return rows.mapInArrow(batches, f"id {kind}, text string").withColumnRenamed("id", id_col)
