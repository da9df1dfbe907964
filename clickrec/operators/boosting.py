"""Boosted trees over users x candidates, grown a level at a time, many models in one pass.

The table has one row per user; the pairs with the candidates exist only inside a task, a block of users at a
time. Every split is a yes/no question about a pair: is a feature of the user above a cut, is it this
candidate, is a feature of the pair above a cut. A pass over the users sums, for each open node of each
model and each question, the gradients of the pairs that answer yes. Spark adds the tasks' sums up node by
node and picks each node's best question, so only one row per node reaches the driver.

All models advance in the same passes, whatever data, features or settings they differ in. A fold model, a
trial of a search or a variant without some features costs arithmetic, but no further job. Scores reached so
far are stored with the users every STORED trees, so a pass never works out more trees anew, and a lost
executor repeats one pass.

Many models are dealt to parts, and the table then has one row per user and part. So a task never holds the
scores of all models, and few users with many models still make work for many tasks.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..config import ModelConfig
from ..session import write_and_reload

# Trees of a part's models together whose scores a pass works out again at most.
STORED = 50
# Pairs held in a task at once.
PAIRS = 1 << 18
# Pairs that are worth a task of their own, counted once for each model.
TASK_PAIRS = 1 << 14
# Models whose scores lie in one row at most.
PART_MODELS = 20
# Candidates with equal scores that are worth a product of matrices of their own.
WIDE = 8

# Columns that the users' table has besides others: feature_ids and feature_values list a user's non-zero
# features; positive lists the candidates clicked, by number. unused lists those left out of training: for a
# plan's sample k, as k times the number of candidates plus the candidate's number.
# pair_values holds the pair features, one after the other, with a value per candidate; held marks users who
# train nothing, but whose loss decides when boosting stops.
USER_COLUMNS = ["user_id", "fold", "held", "feature_ids", "feature_values", "positive", "unused", "pair_values"]
# Those with several numbers per user. Between passes they are stored as bytes, which Spark hands to Python much faster.
LISTS = {"feature_ids": pa.int32(), "feature_values": pa.float64(), "positive": pa.int32(), "unused": pa.int32(),
         "pair_values": pa.float64(), "answers": pa.uint8(), "levels": pa.uint16(), "scores": pa.float32()}
# Columns that no pass needs once the answers to all questions are stored instead: answers has a bit for each question about
# the user, levels tells for each pair feature and candidate how many of the feature's questions are answered with yes.
ANSWERED = {"feature_ids", "feature_values", "pair_values"}


@dataclass(frozen=True)
class Questions:
    """What trees may ask, numbered from 0: first about the user, then the candidate, then the pair."""

    n_features: int
    # The feature and the cut of each question about the user.
    feature: np.ndarray
    cut: np.ndarray
    # Each candidate's answers to the questions about it.
    candidate: np.ndarray
    # Rising cuts of each pair feature.
    pair_cuts: tuple[np.ndarray, ...] = ()
    # Samples of training pairs among which plans may choose.
    samples: int = 1

    @property
    def n_user(self) -> int:
        return len(self.feature)

    @property
    def n_candidates(self) -> int:
        return len(self.candidate)

    def starts(self) -> np.ndarray:
        """The first question about the candidate, then of each pair feature, then the number of questions."""
        return np.cumsum([self.n_user, self.candidate.shape[1], *map(len, self.pair_cuts)])


@dataclass
class Tree:
    """Nodes in the order they were made. A leaf's question is -1; gain is what the node's split gained."""

    question: list[int] = field(default_factory=lambda: [-1])
    yes: list[int] = field(default_factory=lambda: [0])
    no: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, question: int, gain: float, yes: float, no: float) -> tuple[int, int]:
        first = len(self.question)
        self.question[node], self.yes[node], self.no[node], self.gain[node] = question, first, first + 1, gain
        for value in (yes, no):
            for column, entry in ((self.question, -1), (self.yes, 0), (self.no, 0), (self.value, value), (self.gain, 0.0)):
                column.append(entry)
        return first, first + 1


@dataclass(frozen=True)
class Plan:
    """One model to train: its settings, the fold whose users it never sees, the questions it may ask, and its pairs."""

    settings: ModelConfig
    held_fold: int | None = None
    allowed: np.ndarray | None = None
    sample: int = 0


# ---- inside a task ---------------------------------------------------------------------------


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers: each input bit moves about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _alike(questions: Questions, trees: Sequence[Tree], known: np.ndarray | None = None) -> np.ndarray:
    """A number from 0 for each candidate, the same for those that neither ``trees`` nor ``known`` tell apart."""
    first, pairs = questions.starts()[:2]
    asked = sorted({q for tree in trees for q in tree.question if q >= first})
    if asked and asked[-1] >= pairs:
        return np.arange(questions.n_candidates)
    answers = questions.candidate[:, [q - first for q in asked]]
    known = np.zeros(len(answers), int) if known is None else known
    return np.unique(np.column_stack([known, answers]), axis=0, return_inverse=True)[1].ravel()


class Block:
    """Some users with all candidates, as matrices with one row a candidate and one column a user."""

    def __init__(self, questions: Questions, rows: pa.RecordBatch):
        self.questions, n = questions, rows.num_rows
        self.shape = questions.n_candidates, n
        self.users = rows.column("user_id").to_numpy()
        self.fold = rows.column("fold").to_numpy(zero_copy_only=False)
        # What each user answers to the questions about users.
        self.says, levels = self._stored_answers(rows) if "answers" in rows.schema.names else self._answers_of(rows)
        self.held = rows.column("held").to_numpy(zero_copy_only=False).astype(bool)
        self.label = self._marked(rows.column("positive"), self.shape[0])
        self.unused = self._marked(rows.column("unused"), questions.samples * self.shape[0]).reshape(questions.samples, -1, n)
        # For each pair feature: how many of its questions the pair answers with yes, whether users differ in that, and the
        # pairs that have any such answer; None if these are most pairs.
        self.level = [np.ascontiguousarray(level) for level in levels]
        self.differ = [bool((level != level[:, :1]).any()) for level in self.level]
        self.any_yes = [np.flatnonzero(level) if 2 * np.count_nonzero(level) < level.size else None for level in self.level]
        self.starts = questions.starts()
        # The candidates and users of the pairs with such an answer where users differ. All other pairs are ordinary: of a
        # user's answers about pairs, they share those that don't depend on the user. None if most pairs are special.
        differing = [some for some, differ in zip(self.any_yes, self.differ, strict=True) if differ]
        self.special = None if any(some is None for some in differing) else \
            np.unravel_index(np.unique(np.concatenate([np.zeros(0, np.intp), *differing])), self.shape)
        self.special_levels = [] if self.special is None else [level[self.special] for level in self.level]
        self.special_says: dict[int, np.ndarray] = {}
        self.chances: dict[tuple, np.ndarray] = {}
        self.draws: dict[tuple, tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]] = {}
        self.ordinary_draws: dict[int, tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]] = {}

    def _answers_of(self, rows: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        """The answers [question, user] and the levels [candidate, user] of each pair feature, from the features' values."""
        questions, n = self.questions, rows.num_rows
        features = np.zeros((questions.n_features, n))
        ids = rows.column("feature_ids")
        features[ids.flatten().to_numpy(), self._row(ids)] = rows.column("feature_values").flatten().to_numpy()
        values = rows.column("pair_values").flatten().to_numpy(zero_copy_only=False)
        pair = values.reshape(n, len(questions.pair_cuts), -1).transpose(1, 2, 0) if questions.pair_cuts else ()
        return features[questions.feature] > questions.cut[:, None], [
            np.searchsorted(cuts, x, side="left").astype(np.uint16) for cuts, x in zip(questions.pair_cuts, pair, strict=True)]

    def _stored_answers(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The same from the columns answers and levels."""
        n, pairs = rows.num_rows, len(self.questions.pair_cuts)
        bits = rows.column("answers").flatten().to_numpy().reshape(n, -(-self.questions.n_user // 8))
        levels = rows.column("levels").flatten().to_numpy().reshape(n, pairs, self.shape[0] if pairs else 0)
        return np.ascontiguousarray(np.unpackbits(bits, axis=1)[:, :self.questions.n_user].T).view(bool), levels.transpose(1, 2, 0)

    def stored_answers(self) -> dict[str, pa.Array]:
        """The columns answers and levels."""
        n = self.shape[1]
        levels = np.stack(self.level).transpose(2, 0, 1) if self.level else np.zeros((n, 0), np.uint16)
        lists = {"answers": np.packbits(self.says.T, axis=1), "levels": levels.reshape(n, -1 if self.level else 0)}
        return {name: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                for name, x in lists.items()}

    @staticmethod
    def _row(lists: pa.ListArray) -> np.ndarray:
        return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))

    def _marked(self, lists: pa.ListArray, height: int) -> np.ndarray:
        marks = np.zeros((height, len(lists)), bool)
        marks[lists.flatten().to_numpy(), self._row(lists)] = True
        return marks

    def answers(self, question: int, candidates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Which pairs with ``candidates`` answer yes.

        One row stands for all candidates, or one column for all users, where they don't differ.
        """
        if question < self.starts[0]:
            return self.says[None, question]
        if question < self.starts[1]:
            return self.questions.candidate[candidates, question - self.starts[0], None]
        k = self._pair_feature(question)
        level = self.level[k] if self.differ[k] else self.level[k][:, :1]
        return level[candidates] > question - self.starts[k + 1]

    def _pair_feature(self, question: int) -> int:
        return int(np.searchsorted(self.starts, question, side="right")) - 2

    def ordinary_answers(self, question: int, candidates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """What ordinary pairs answer: one row for all candidates, or one column for all users."""
        if question >= self.starts[1] and self.differ[self._pair_feature(question)]:
            return np.zeros((len(np.arange(self.shape[0])[candidates]), 1), bool)
        return self.answers(question, candidates)

    def special_answers(self, question: int) -> np.ndarray:
        """What each special pair answers. Models ask many of the same questions, so a block works them out once."""
        if question not in self.special_says:
            candidates, users = self.special
            if question < self.starts[0]:
                self.special_says[question] = self.says[question][users]
            elif question < self.starts[1]:
                self.special_says[question] = self.answers(question)[candidates, 0]
            else:
                k = self._pair_feature(question)
                self.special_says[question] = self.special_levels[k] > question - self.starts[k + 1]
        return self.special_says[question]

    def reached(self, tree: Tree, values: np.ndarray, answers: Callable[[int], np.ndarray], node: int = 0) -> np.ndarray:
        """Each pair's entry of ``values``, which has one per node, for the leaf it comes to. Shaped as ``answers``."""
        if tree.question[node] < 0:
            return values[node].reshape(1, 1)
        yes, no = (self.reached(tree, values, answers, child) for child in (tree.yes[node], tree.no[node]))
        return np.where(answers(tree.question[node]), yes, no)

    def score(self, trees: Sequence[Tree], candidates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The sum of the trees' values for each pair with ``candidates``."""
        def total(shape: tuple[int, int], answers: Callable[[int], np.ndarray]) -> np.ndarray:
            found = np.zeros(shape, np.float32)
            for tree in trees:
                found += self.reached(tree, np.array(tree.value, np.float32), answers)
            return found

        chosen = np.arange(self.shape[0])[candidates]
        if not np.array_equal(chosen, np.arange(self.shape[0])):
            return total((len(chosen), self.shape[1]), lambda q: self.answers(q, candidates))
        asked = sorted({q for tree in trees for q in tree.question if q >= self.starts[0]})
        if self.special is None or not asked or asked[-1] < self.starts[1]:
            return total(self.shape, self.answers)
        # Ordinary pairs with candidates that answer alike are worked out once, special ones each.
        told_apart = np.column_stack([self.ordinary_answers(q) for q in asked])
        _, first, group = np.unique(told_apart, axis=0, return_index=True, return_inverse=True)
        found = total((len(first), self.shape[1]), lambda q: self.ordinary_answers(q, first))[group.ravel()]
        found[self.special] = total((1, len(self.special[0])), self.special_answers)[0]
        return found

    def chance(self, seed: int, *parts: int) -> np.ndarray:
        """A repeatable number in [0, 1) for every pair."""
        salt = np.uint64(0)
        for part in (seed, *parts):
            salt = _mix(np.array([part + 1], np.uint64) + salt * np.uint64(0x9E3779B97F4A7C15))
        users = _mix(self.users.astype(np.int64).view(np.uint64) ^ salt)
        return _mix(users + np.arange(self.shape[0], dtype=np.uint64)[:, None]) / 2.0**64

    def drawn(self, sample: int, rate: float, seed: int, draw: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """1 for the pairs of a sample that a tree sees, else 0; and the candidates and users of the positive ones among them.

        Fold models draw alike, so a block works it out once.
        """
        key = sample, rate, seed, draw if rate < 1 else 0
        if key not in self.draws:
            seen = ~self.unused[sample]
            if rate < 1:
                if (seed, draw) not in self.chances:
                    self.chances[seed, draw] = self.chance(seed, draw)
                seen &= self.chances[seed, draw] < rate
            self.draws[key] = seen.astype(np.float64), np.nonzero(seen & self.label)
        return self.draws[key]

    def _ordinary(self, drawn: tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The ordinary ones of the pairs ``drawn``."""
        seen, clicked = drawn
        if id(seen) not in self.ordinary_draws:
            ordinary = seen.copy()
            ordinary[self.special] = 0
            left = ordinary[clicked] > 0
            self.ordinary_draws[id(seen)] = ordinary, (clicked[0][left], clicked[1][left])
        return self.ordinary_draws[id(seen)]

    def sums(self, tree: Tree, nodes: list[int], users: np.ndarray, score: np.ndarray, group: np.ndarray,
             drawn: tuple[np.ndarray, tuple[np.ndarray, np.ndarray]], about_pairs: bool) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the loss's gradient and curvature over the drawn pairs of the marked ``users`` in each of the ``nodes``.

        ``score`` has a row for each ``group`` of candidates. The first sums are [node, weight, user]: over each user's
        pairs. The others are [node, weight, question]: over the pairs that answer yes to a question about the
        candidate or the pair; those about the pair are left at 0 unless ``about_pairs``.
        """
        p = 1 / np.add(1, np.exp(-score), dtype=np.float64)
        slopes = np.stack([p, (1 - p) * p])
        n_candidates, n_users = self.shape
        asks_pairs = max(tree.question) >= self.starts[1]
        special = self.special is not None and (asks_pairs or about_pairs)
        if special:
            c, u = self.special
            weights = slopes[:, group[c], u] * drawn[0][c, u]
            weights[0] -= drawn[0][c, u] * self.label[c, u]
            at = self._places(tree, nodes, users[u], self.special_answers).ravel()
            levels = self.special_levels
        elif asks_pairs or about_pairs:
            weights = slopes if np.array_equal(group, np.arange(n_candidates)) else slopes[:, group]
            weights *= drawn[0]
            weights[0][drawn[1]] -= 1
            at = np.broadcast_to(self._places(tree, nodes, users, self.answers), self.shape)
            levels = self.level
        if special or not asks_pairs:
            among = self._ordinary(drawn) if asks_pairs else drawn
            by_user, by_candidate = self._sums_of_products(tree, nodes, users, slopes, group, among)
            if asks_pairs:
                for by, one, size in ((by_user, u, n_users), (by_candidate, c, n_candidates)):
                    for i, weight in enumerate(weights):
                        by[:, i] += np.bincount(at * size + one, weight, (len(nodes) + 1) * size).reshape(-1, size)[:-1]
        else:
            by_user, by_candidate = np.zeros((len(nodes), 2, n_users)), np.zeros((len(nodes), 2, n_candidates))
            for i in range(len(nodes)):
                inside = weights * (at == i).astype(np.float64)
                by_user[i], by_candidate[i] = inside.sum(axis=1), inside.sum(axis=2)
        parts = [by_candidate @ self.questions.candidate]
        if not about_pairs:
            parts.append(np.zeros((len(nodes), 2, self.starts[-1] - self.starts[1])))
        else:
            for k, cuts in enumerate(self.questions.pair_cuts):
                size = len(cuts) + 1
                if not self.differ[k]:
                    parts.append(by_candidate @ (self.level[k][:, :1] > np.arange(len(cuts))))
                    continue
                some = slice(None) if special or self.any_yes[k] is None else self.any_yes[k]
                key = at.ravel()[some].astype(np.intp)
                key *= size
                key += levels[k].ravel()[some]
                summed = np.stack([np.bincount(key, w.ravel()[some], (len(nodes) + 1) * size).reshape(-1, size)[:-1] for w in weights], axis=1)
                parts.append(summed[..., ::-1].cumsum(axis=-1)[..., ::-1][..., 1:])
        return by_user, np.concatenate(parts, axis=-1)

    def _places(self, tree: Tree, nodes: list[int], users: np.ndarray, answers: Callable[[int], np.ndarray]) -> np.ndarray:
        """The place of each pair's node in ``nodes``; other pairs, and those of users not marked, have the number after the last."""
        place = np.full(len(tree.question), len(nodes), np.intp)
        place[nodes] = np.arange(len(nodes))
        return np.where(users, self.reached(tree, place, answers), len(nodes))

    def _sums_of_products(self, tree: Tree, nodes: list[int], users: np.ndarray, slopes: np.ndarray, group: np.ndarray,
                          drawn: tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each node's pairs by user and by candidate, if the tree asks nothing about pairs or all drawn are ordinary.

        A node's pairs are then those of some users with some candidates, and a whole group of candidates has one
        slope per user. So products of matrices sum them up, and few steps are taken for every single pair.
        """
        marks = {0: (users, np.ones(self.shape[0], bool))}
        for node, question in enumerate(tree.question):
            if question >= 0:
                some_users, some = marks.pop(node)
                yes, about_user = self.ordinary_answers(question).ravel(), question < self.starts[0]
                for child, a in ((tree.yes[node], yes), (tree.no[node], ~yes)):
                    marks[child] = (some_users & a, some) if about_user else (some_users, some & a)
        of_users, of_candidates = (np.array([marks[node][i] for node in nodes], np.float64) for i in (0, 1))
        seen, clicked = drawn
        by_user, by_candidate = np.zeros((len(nodes), 2, self.shape[1])), np.zeros((len(nodes), 2, self.shape[0]))
        for i in range(len(nodes)):
            by_user[i, 0] -= np.bincount(clicked[1], of_candidates[i, clicked[0]], self.shape[1])
            by_candidate[i, 0] -= np.bincount(clicked[0], of_users[i, clicked[1]], self.shape[0])
        sizes = np.bincount(group)
        for wide in np.flatnonzero(sizes >= WIDE):
            members = np.flatnonzero(group == wide)
            pairs = seen[members]
            by_user += (of_candidates[:, members] @ pairs)[:, None] * slopes[:, wide]
            sloped = (of_users[:, None] * slopes[:, wide]).reshape(-1, self.shape[1])
            by_candidate[:, :, members] += (sloped @ pairs.T).reshape(len(nodes), 2, -1)
        narrow = np.flatnonzero(sizes[group] < WIDE)
        pairs = slopes[:, group[narrow]]
        pairs *= seen[narrow]
        by_user += (of_candidates[:, narrow] @ pairs).transpose(1, 0, 2)
        by_candidate[:, :, narrow] += (of_users @ pairs.transpose(0, 2, 1)).transpose(1, 0, 2)
        return by_user * of_users[:, None], by_candidate * of_candidates[:, None]


def _packed(lists: pa.ListArray) -> pa.Array:
    """The numbers of each list as bytes."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def _unpacked(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``rows`` with lists again where their numbers are stored as bytes."""
    for i, name in enumerate(rows.schema.names):
        column = rows.column(i)
        if name in LISTS and pa.types.is_binary(column.type):
            _, ends, data = column.buffers()
            ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
            values = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]].view(LISTS[name].to_pandas_dtype())
            ends = (ends - ends[0]) // values.itemsize
            rows = rows.set_column(i, name, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)))
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], questions: Questions) -> Iterator[tuple[pa.RecordBatch, Block]]:
    size = max(1, PAIRS // max(1, questions.n_candidates))
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size)
            yield rows, Block(questions, rows)


def _part_blocks(batches: Iterator[pa.RecordBatch], questions: Questions,
                 models: list[Growing], parts: int) -> Iterator[tuple[pa.RecordBatch, Block, list[Growing]]]:
    """Blocks of rows of one part each, with those of ``models`` that the part holds."""
    def runs() -> Iterator[pa.RecordBatch]:
        for batch in map(_unpacked, batches):
            part = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)

    for rows, block in _blocks(runs(), questions):
        part = rows.column("part")[0].as_py()
        yield rows, block, [m for m in models if m.number % parts == part]


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score.astype(np.float64)))


def _stored_scores(rows: pa.RecordBatch) -> np.ndarray:
    """[place, user]: the scores stored with the rows."""
    return rows.column("scores").flatten().to_numpy().reshape(rows.num_rows, -1).T


# ---- training --------------------------------------------------------------------------------


class Growing:
    """A model in training: finished trees, the tree at hand and its open nodes."""

    def __init__(self, number: int, plan: Plan):
        self.number, self.plan = number, plan
        # Finished trees, after ``before`` others that a snapshot leaves out; scores of the first ``stored`` are stored.
        self.trees: list[Tree] = []
        self.before = self.stored = 0
        # Where each candidate's score is stored in a user's row. Candidates that no stored tree tells apart share a place.
        # None: every model of the part has a score for every candidate, in order.
        self.places: np.ndarray | None = None
        self.losses: list[float] = []
        self.done = plan.settings.max_iter < 1
        self._start()

    def _start(self) -> None:
        self.tree, self.open, self.depth = Tree(), [0], 0

    def snapshot(self) -> Growing:
        """The model as tasks need it: without the trees whose scores are stored, so that it stays small."""
        small = copy.copy(self)
        small.trees, small.before, small.stored, small.losses = self.trees[self.stored:], self.stored, 0, []
        return small

    def users(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The users that train the model, and those whose loss decides when it is done."""
        seen = (block.fold != self.plan.held_fold) if self.plan.held_fold is not None else np.ones(block.shape[1], bool)
        return seen & ~block.held, seen & block.held

    def groups(self, questions: Questions, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group of each candidate among those with equal scores so far, each group's first candidate, and its stored place."""
        places = self.places
        if places is None:
            places = np.arange(questions.n_candidates) + self.number // parts * questions.n_candidates
        group = _alike(questions, self.trees, places)
        first = np.unique(group, return_index=True)[1]
        return group, first, places[first]

    def drawn(self, block: Block) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The pairs of the block that this tree sees, and the positive ones among them."""
        s = self.plan.settings
        return block.drawn(self.plan.sample, s.subsampling_rate, s.seed, (self.before + len(self.trees)) // s.resample_every)

    def questions(self, total: int) -> np.ndarray:
        """Which questions this tree may ask."""
        s, allowed = self.plan.settings, self.plan.allowed
        drawn = np.random.default_rng([s.seed, self.before + len(self.trees)]).random(total) < s.column_rate
        return drawn if allowed is None else drawn & allowed

    def leaf(self, gradient: float, curvature: float) -> float:
        s = self.plan.settings
        return -s.step_size * np.sign(gradient) * max(abs(gradient) - s.l1, 0.0) / (curvature + s.l2 + 1e-9)

    def advance(self, found: dict[int, dict]) -> None:
        """Take each open node's best split, best first, as long as there is room for leaves."""
        s = self.plan.settings
        if self.depth == 0 and -1 in found:
            self.losses.append(found[-1]["gain"])
            if np.argmin(self.losses) <= len(self.losses) - 1 - s.patience:
                del self.trees[max(1, int(np.argmin(self.losses))):]
                self.done = True
                return
        opened = []
        for node in sorted((n for n in found if n >= 0 and found[n]["gain"] > s.min_gain), key=lambda n: -found[n]["gain"]):
            if (len(self.tree.question) + 1) // 2 >= s.max_leaves:
                break
            f = found[node]
            yes = self.leaf(f["yes_gradient"], f["yes_curvature"])
            no = self.leaf(f["gradient"] - f["yes_gradient"], f["curvature"] - f["yes_curvature"])
            opened += self.tree.split(node, f["question"], f["gain"], yes, no)
        self.open, self.depth = opened, self.depth + 1
        if not opened or self.depth >= s.max_depth or (len(self.tree.question) + 1) // 2 >= s.max_leaves:
            self.trees.append(self.tree)
            self.done = len(self.trees) >= s.max_iter
            self._start()


def _level_sums(batches: Iterator[pa.RecordBatch], questions: Questions, growing: list[Growing],
                parts: int) -> Iterator[pa.RecordBatch]:
    """The task's sums for every open node, and at the start of a tree the loss on held-back users (node -1)."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    groups = {g.number: g.groups(questions, parts) for g in growing}
    first_pair = questions.starts()[1]
    about_pairs = {g.number: bool(questions.pair_cuts) and (g.plan.allowed is None or g.plan.allowed[first_pair:].any()) for g in growing}

    def add(key, values):
        totals[key] = totals[key] + values if key in totals else values

    for rows, block, held in _part_blocks(batches, questions, growing, parts):
        if not held:  # all models of this part are done
            continue
        stored, nodes, by_user, answered = _stored_scores(rows), [], [], []
        for g in held:
            group, first, places = groups[g.number]
            score = stored[places] + block.score(g.trees, first)
            trained, watched = g.users(block)
            if g.depth == 0 and watched.any():
                kept = ~block.unused[g.plan.sample][:, watched]
                s = score[:, watched].astype(np.float64)
                loss = (np.logaddexp(0, s)[group] * kept).sum() - s[group][kept & block.label[:, watched]].sum()
                add((g.number, -1), np.array([loss, kept.sum()]))
            of_users, others = block.sums(g.tree, g.open, trained, score, group, g.drawn(block), about_pairs[g.number])
            nodes += [(g.number, node) for node in g.open]
            by_user.append(of_users)
            answered.append(others)
        # One product answers the questions about the user for every node of every model.
        of_users = np.concatenate(by_user)
        about_user = (of_users.reshape(-1, len(block.users)) @ block.says.T.astype(np.float64)).reshape(*of_users.shape[:2], -1)
        sums = np.concatenate([about_user, np.concatenate(answered), of_users.sum(axis=-1, keepdims=True)], axis=-1)
        for key, values in zip(nodes, sums, strict=True):
            add(key, values.ravel())
    keys = list(totals)
    yield pa.record_batch([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                           pa.array([totals[k].astype("<f8").tobytes() for k in keys], pa.binary())], ["model", "node", "sums"])


BEST = pa.schema([
    ("model", pa.int32()), ("node", pa.int32()), ("question", pa.int32()), ("gain", pa.float64()),
    ("yes_gradient", pa.float64()), ("yes_curvature", pa.float64()), ("gradient", pa.float64()), ("curvature", pa.float64())])


def _best_split(sums: np.ndarray, settings: ModelConfig, allowed: np.ndarray) -> tuple:
    """The best question for a node with these sums: BEST without model and node."""
    def worth(g, h):
        return np.maximum(np.abs(g) - settings.l1, 0) ** 2 / (h + settings.l2 + 1e-9)

    (yes_g, g), (yes_h, h) = ((x[:-1], x[-1]) for x in sums)
    gains = worth(yes_g, yes_h) + worth(g - yes_g, h - yes_h) - worth(g, h)
    fits = allowed & (yes_h >= settings.min_curvature) & (h - yes_h >= settings.min_curvature)
    # Rounded, so that the order in which sums were added can't decide between equal questions.
    gains = np.where(fits, np.round(gains, 7), 0.0)
    best = int(gains.argmax())
    return best, float(gains[best]), float(yes_g[best]), float(yes_h[best]), float(g), float(h)


def _decided(batches: Iterator[pa.RecordBatch], growing: dict[int, Growing]) -> Iterator[pa.RecordBatch]:
    """A row of BEST for each node whose sums come to this task; for node -1, the mean loss as gain."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for model, node, raw in zip(*(batch.column(c).to_pylist() for c in ("model", "node", "sums")), strict=True):
            sums = np.frombuffer(raw, "<f8")
            totals[model, node] = totals[model, node] + sums if (model, node) in totals else sums
    allowed, rows = {}, []
    for (model, node), sums in totals.items():
        if node < 0:
            rows.append((model, node, -1, float(sums[0] / sums[1]), 0.0, 0.0, 0.0, 0.0))
            continue
        sums = sums.reshape(2, -1)
        if model not in allowed:
            allowed[model] = growing[model].questions(sums.shape[1] - 1)
        rows.append((model, node, *_best_split(sums, growing[model].plan.settings, allowed[model])))
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), BEST.types, strict=True)], schema=BEST)


def _best_splits(table: DataFrame, questions: Questions, growing: list[Growing], parts: int) -> list:
    """One pass over the users: a row of BEST for each open node."""
    growing = [m.snapshot() for m in growing]
    known = {m.number: m for m in growing}
    sums = table.mapInArrow(lambda batches: _level_sums(batches, questions, growing, parts),
                            "model int, node int, sums binary")
    return sums.repartition("model", "node").mapInArrow(
        lambda batches: _decided(batches, known), from_arrow_schema(BEST)).collect()


def _with_scores(users: DataFrame, questions: Questions, models: list[Growing], parts: int, start: float | None) -> DataFrame:
    """``users`` with the scores of all finished trees, stored anew; from ``start`` when there are none yet.

    Models that are done need no scores.
    """
    columns = [f.name for f in users.schema if f.name != "scores" and f.name not in ANSWERED]
    stored_columns = [*columns, *(["answers", "levels"] if start is not None else []), "scores"]
    growing = [m for m in models if not m.done]
    known = [m.snapshot() for m in growing]
    used = [0] * parts
    for m in growing:
        group = np.zeros(questions.n_candidates, int) if start is not None else _alike(questions, m.trees[m.stored:], m.places)
        part = m.number % parts
        m.places = used[part] + group
        used[part] += int(group.max()) + 1
        m.stored = len(m.trees)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {m.number: m.groups(questions, parts) for m in known}
        for rows, block, held in _part_blocks(batches, questions, known, parts):
            if not held:
                continue
            if start is not None:
                now = np.full((block.shape[1], len(held)), start, np.float32)
            else:
                before = _stored_scores(rows)
                now = np.concatenate([before[groups[m.number][2]] + block.score(m.trees, groups[m.number][1]) for m in held]).T
            scores = pa.ListArray.from_arrays(pa.array(np.arange(len(now) + 1, dtype=np.int32) * now.shape[1]), pa.array(now.ravel()))
            new = {"scores": scores} | (block.stored_answers() if start is not None else {})
            found = [new[c] if c in new else rows.column(c) for c in stored_columns]
            yield pa.record_batch([_packed(x) if c in LISTS else x for c, x in zip(stored_columns, found, strict=True)], stored_columns)

    fields = ", ".join(f"`{c}` {'binary' if c in LISTS else users.schema[c].dataType.simpleString()}" for c in stored_columns)
    return write_and_reload(users.mapInArrow(scored, fields), users.sparkSession, "boosting-scores")


def train(users: DataFrame, questions: Questions, plans: list[Plan]) -> tuple[float, list[list[Tree]]]:
    """Train all ``plans`` on ``users`` (USER_COLUMNS) and return (starting score, the trees of each model).

    Every model starts from the log-odds of the overall share of positive pairs. Equal inputs give equal
    trees, however the users are spread over tasks: samples are drawn by hashes of user and candidate.
    """
    counts = users.agg(F.count("*").alias("n"), F.sum(F.size("positive")).alias("positive")).first()
    pairs = counts["n"] * questions.n_candidates
    if not pairs:
        return 0.0, [[] for _ in plans]
    share = min(max(counts["positive"] / pairs, 1e-6), 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    # A table of few users may lie in one file; its pairs, once for each model, are worth more tasks.
    tasks = min(users.sparkSession.sparkContext.defaultParallelism, int(pairs) * len(plans) // TASK_PAIRS)
    user_tasks = max(1, min(tasks, int(pairs) // TASK_PAIRS))
    parts = min(len(plans), max(tasks // user_tasks, -(-len(plans) // PART_MODELS)))
    # Neighbours, such as the fold models of a trial, go to the same part, where they share their draws.
    together = -(-len(plans) // parts)
    parts = -(-len(plans) // together)
    users = users.select(*USER_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    if parts > 1:
        users = users.repartitionByRange(max(tasks, users.rdd.getNumPartitions()), "part", "user_id")
    else:
        # Equal parts, as many as run at once or a multiple: every pass waits for its last task.
        users = users.repartition(max(tasks, 1) * -(-users.rdd.getNumPartitions() // max(tasks, 1)))
    models = [Growing(i % together * parts + i // together, plan) for i, plan in enumerate(plans)]
    table = _with_scores(users, questions, models, parts, start)
    while growing := [m for m in models if not m.done]:
        best = _best_splits(table, questions, growing, parts)
        for m in growing:
            m.advance({row["node"]: row.asDict() for row in best if row["model"] == m.number})
        if sum(len(m.trees) - m.stored for m in models if not m.done) >= STORED * parts:
            # Early stopping may take back trees whose scores are stored, but then the model is done.
            table = _with_scores(table, questions, models, parts, None)
    return start, [m.trees for m in models]


# ---- scoring ---------------------------------------------------------------------------------


def score(users: DataFrame, questions: Questions, start: float, models: list[list[Tree]],
          by_fold: bool = False) -> DataFrame:
    """``users`` with ``probabilities``: one number per candidate, in one pass without a shuffle.

    It is the mean of all models' probabilities or, ``by_fold``, that of the model numbered as the user's fold.
    """
    columns = users.columns
    groups = [_alike(questions, trees) for trees in models]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, questions):
            found = np.zeros(block.shape)
            for i, (trees, group) in enumerate(zip(models, groups, strict=True)):
                if by_fold and not (block.fold == i).any():
                    continue
                # Candidates that no question tells apart are worked out once.
                probability = _probability(start + block.score(trees, np.unique(group, return_index=True)[1]))[group]
                found = np.where(block.fold == i, probability, found) if by_fold else found + probability / len(models)
            found = found.T
            ends = pa.array(np.arange(len(found) + 1) * block.shape[0], pa.int32())
            yield pa.record_batch([*map(rows.column, columns), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                  [*columns, "probabilities"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in users.schema)
    return users.mapInArrow(scored, f"{fields}, probabilities array<double>")
