"""A small causal self-attention model of words spelled in subword ids, in NumPy.

A token is a word or a text's end.  Before each token, the model attends to the tokens before it, which are known by their
subword ids, and mixes a few spelling chains accordingly.  A chain gives the probability of each subword after the last one
of the same word, so a token's probability is the product over its subwords, summed over the chains.

Learning takes rounds.  In each, any number of tasks go over their own texts with the same model: they count subwords by
chain, each text by how well the chains fit it, and train the attention by gradient descent to weight the chains before each
token.  The next model has the chains of all counts together and the mean of the attention's weights."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass

import numpy as np
import tiktoken

#: Merges taken from the vocabulary file, the most frequent first, beside the 256 bytes.
MERGES = 256
#: After the subwords: a word's start and end, and the text's end.
START, STOP, END = 256 + MERGES, 257 + MERGES, 258 + MERGES
SYMBOLS = 259 + MERGES
CHAINS = 8
WIDTH = 8
#: Tokens in a window, and those at its end that are scored; the others are context, and were scored in the window before.
WINDOW, SCORED = 24, 16
#: Weight of the more general distribution in a chain, as a number of observations.
PRIOR = 5.0
#: Windows in a training step and in a scoring step.
BATCH = 256
#: A task with fewer training steps in its texts goes over them again, up to so many.
STEPS = 30
#: Runs of rows are added up side by side, one row of each at a time, but for what is longer than this.
SHORT = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes and first merges of a byte-level vocabulary file with a base64 string and its rank on each line."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file.read().splitlines()[: 256 + MERGES]]
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def sums(table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the table's rows that ``rows`` lists, one for each run of the list; ``starts`` holds where the runs begin."""
    sizes = np.diff(np.append(starts, len(rows)))
    order = np.argsort(-sizes, kind="stable")
    begins, out = starts[order], np.zeros((len(starts), table.shape[1]), table.dtype)
    longer = len(starts) - np.cumsum(np.bincount(np.minimum(sizes, SHORT + 1), minlength=SHORT + 2))
    for i, n in enumerate(longer[:SHORT]):
        out[:n] += table.take(rows[begins[:n] + i], 0)
    for j in range(longer[SHORT]):
        out[j] += table.take(rows[begins[j] + SHORT : begins[j] + sizes[order[j]]], 0).sum(0)
    found = np.empty_like(out)
    found[order] = out
    return found


@dataclass
class Spelling:
    """Words as chains of symbols: the steps ``before * SYMBOLS + after`` of all words, and where each word's start."""

    steps: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: list[str], ranks: dict[bytes, int]) -> Spelling:
        """The given words without white space, then two tokens without spelling: the text's start, and its end."""
        encoding = tiktoken.Encoding("subwords", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        ids = np.array(encoding.encode_ordinary("".join([f" {w}" for w in words])), np.int64)
        first = np.zeros(512, bool)
        first[[i for piece, i in ranks.items() if piece.startswith(b" ")]] = True
        begins = np.flatnonzero(first[ids])
        symbols = np.insert(ids, begins, START)
        begins = begins + np.arange(len(begins))
        after = np.append(symbols[1:], STOP)
        after[begins[1:] - 1] = STOP
        return cls(np.append(symbols * SYMBOLS + after, [START * SYMBOLS + START, START * SYMBOLS + END]), np.append(begins, len(symbols) + np.arange(2)))

    def pick(self, words: np.ndarray) -> Spelling:
        """The spelling of the words at the given places, in that order."""
        sizes = np.diff(np.append(self.starts, len(self.steps)))[words]
        starts = np.cumsum(sizes) - sizes
        return Spelling(self.steps[np.repeat(self.starts[words] - starts, sizes) + np.arange(sizes.sum())], starts)

    def total(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of the table's rows of its steps."""
        return sums(table, self.steps, self.starts)

    def mean(self, table: np.ndarray) -> np.ndarray:
        """For each word the mean of the table's rows of its subwords."""
        return sums(table, self.steps // SYMBOLS, self.starts) / np.diff(np.append(self.starts, len(self.steps)))[:, None].astype(np.float32)


@dataclass
class Texts:
    """Texts laid end to end, each with its end: the places of their words in ``spelled``, and each text's number of tokens.

    ``before`` holds the last token before each one of ``after``; a text's first token follows the text's start."""

    spelled: Spelling
    before: np.ndarray
    after: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, spelled: Spelling, sizes: np.ndarray) -> Texts:
        """From the places of all words, text after text, and each text's number of words."""
        lengths, n = sizes + 1, len(spelled.starts) - 2
        ends = np.cumsum(lengths)
        before, after = np.full(ends[-1], n), np.full(ends[-1], n + 1)
        inner = np.ones(ends[-1], bool)
        inner[ends - 1] = False
        after[inner] = codes
        before[1:][inner[:-1]] = codes
        return cls(spelled, before, after, lengths)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: the first scored place, the text's start and its end, of each."""
    counts = -(-lengths // SCORED)
    begin = np.repeat(np.cumsum(lengths) - lengths, counts)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return begin + turn * SCORED, begin, begin + np.repeat(lengths, counts)


def seen_before(before: np.ndarray, first: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The tokens in each window; places ahead of a text repeat its start."""
    return before[np.clip(first[:, None] + np.arange(SCORED - WINDOW, SCORED), begin[:, None], len(before) - 1)]


class AttentionModel:
    """Tables by symbol for queries, keys, values and the last token's own say, and the chains' log probabilities."""

    def __init__(self, ranks: dict[bytes, int], seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.ranks = ranks
        shapes = {"tokens": (SYMBOLS, 3 * WIDTH + CHAINS), "out": (WIDTH, CHAINS), "near": (WINDOW,), "bias": (CHAINS,)}
        self.weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        self.chains = np.full((SYMBOLS**2, CHAINS), -np.log(SYMBOLS), np.float32)
        #: The chains' shares in the texts, once there are any.
        self.shares: np.ndarray | None = None

    @property
    def rows(self) -> int:
        """Number of rows that ``study`` returns."""
        return SYMBOLS**2 + 2 + sum(w.size for w in self.weights.values()) // CHAINS

    def fit(self, texts: list[list[str]], rounds: int = 12) -> AttentionModel:
        """Learn from texts, given as lists of words.  Without any, every subword stays equally likely."""
        if not texts:
            return self
        words = sorted({w for t in texts for w in t})
        codes = {w: i for i, w in enumerate(words)}
        places = np.array([codes[w] for t in texts for w in t], np.int64)
        laid = Texts.of(places, Spelling.of(words, self.ranks), np.array([len(t) for t in texts]))
        for _ in range(rounds):
            self.learn(self.study([laid]))
        return self

    def study(self, parts: Iterable[Texts]) -> np.ndarray:
        """What a round takes from some texts, as rows of one number for each chain.

        The rows of different texts are to be added up and given to ``learn``."""
        seen, shares, trained = np.zeros((CHAINS, SYMBOLS**2)), np.zeros(CHAINS), 0
        own, draw = copy(self), np.random.default_rng(0)
        own.weights = {name: w.copy() for name, w in self.weights.items()}
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for part in parts:
            likely, sizes = part.spelled.total(self.chains), np.diff(np.append(part.spelled.starts, len(part.spelled.steps)))
            text = np.repeat(np.arange(len(part.lengths)), part.lengths)
            if self.shares is None:
                member = draw.dirichlet(np.full(CHAINS, 0.1), len(part.lengths))
            else:
                member = np.stack([np.bincount(text, likely[part.after, m], len(part.lengths)) for m in range(CHAINS)], 1)
                member += np.log(self.shares + 1e-9)
                member = np.exp(member - member.max(1, keepdims=True))
                member /= member.sum(1, keepdims=True)
                trained = own._train(part, likely, moments, trained)
            for m in range(CHAINS):
                times = np.bincount(part.after, member[text, m], len(sizes))
                seen[m] += np.bincount(part.spelled.steps, np.repeat(times, sizes), SYMBOLS**2)
            shares += member.sum(0)
        weights = np.concatenate([w.ravel() for w in own.weights.values()]).reshape(-1, CHAINS) * float(trained)
        return np.concatenate([seen.T, [shares, np.full(CHAINS, float(trained))], weights])

    def learn(self, found: np.ndarray) -> None:
        """Take over what a round found in all texts together."""
        seen, shares, trained, weights = np.split(found, np.cumsum([SYMBOLS**2, 1, 1]))
        if not shares.any():
            return

        def smoothed(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
            counts = counts.reshape(SYMBOLS, SYMBOLS) + PRIOR * prior
            return counts / counts.sum(1, keepdims=True)

        every = seen.sum(1)
        general = every.reshape(SYMBOLS, SYMBOLS).sum(0) + 1.0
        shared = smoothed(every, np.tile(general / general.sum(), (SYMBOLS, 1)))
        self.chains = np.log(np.stack([smoothed(column, shared).ravel() for column in seen.T], 1)).astype(np.float32)
        self.shares = shares[0] / shares.sum()
        if trained[0, 0]:
            parts = np.split((weights / trained[0, 0]).ravel(), np.cumsum([w.size for w in self.weights.values()])[:-1])
            self.weights = {name: part.reshape(w.shape).astype(np.float32) for (name, w), part in zip(self.weights.items(), parts)}

    def _attend(self, rows: np.ndarray, first: np.ndarray, begin: np.ndarray) -> tuple:
        """Mixture weights before each scored token of a batch of windows, and what led to them.

        ``rows`` holds the table's row of each token in the windows."""
        places = first[:, None] + np.arange(SCORED - WINDOW, SCORED)
        q, own = rows[:, WINDOW - SCORED :, :WIDTH], rows[:, WINDOW - SCORED :, 3 * WIDTH :]
        k, v = rows[..., WIDTH : 2 * WIDTH], rows[..., 2 * WIDTH : 3 * WIDTH]
        scores = np.matmul(q, k.transpose(0, 2, 1))
        away = np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW)
        scores += np.where(away >= 0, self.weights["near"][np.maximum(away, 0)], np.float32(-1e9))
        short = np.flatnonzero(places[:, 0] < begin)
        scores[short] += np.where(places[short] < begin[short, None], np.float32(-1e9), np.float32(0))[:, None, :]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        total = scores @ np.ones((WINDOW, 1), np.float32) + np.float32(1e-30)
        context = scores @ v / total
        mix = context @ self.weights["out"] + own + self.weights["bias"]
        np.exp(np.minimum(mix, 60, out=mix), out=mix)
        mix /= mix @ np.ones((CHAINS, 1), np.float32)
        return mix, context, scores, total, (q, k, v), away

    def _train(self, part: Texts, likely: np.ndarray, moments: dict[str, tuple[np.ndarray, np.ndarray]], trained: int) -> int:
        """Train the attention on all windows of some texts, after ``trained`` steps on others; the number of steps by then."""
        first, begin, end = windows(part.lengths)
        count = -(-len(first) // BATCH)
        for turn in range(trained + 1, trained + 1 + max(count, STEPS - trained)):
            batch = slice(turn % count, None, count)
            seen = seen_before(part.before, first[batch], begin[batch])
            # The words of the batch, and where each one's places begin among the sorted ones.
            order = np.argsort(seen, axis=None)
            words = seen.ravel()[order]
            begins = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            words, place = words[begins], np.empty(seen.size, np.int64)
            place[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, seen.size)))
            picked = part.spelled.pick(words)
            rows = picked.mean(self.weights["tokens"])[place.reshape(seen.shape)]
            mix, context, scores, total, (q, k, v), away = self._attend(rows, first[batch], begin[batch])
            scores /= total
            places = first[batch][:, None] + np.arange(SCORED)
            inside = places < end[batch][:, None]
            truth = likely[part.after[np.minimum(places, len(part.after) - 1)]]
            truth = mix * np.exp(truth - truth.max(2, keepdims=True))
            error = (mix - truth / truth.sum(2, keepdims=True)) * (inside / np.float32(inside.sum()))[..., None]
            to_context = error @ self.weights["out"].T
            to_scores = to_context @ v.transpose(0, 2, 1)
            to_scores = scores * (to_scores - (scores * to_scores).sum(2, keepdims=True))
            slope = np.zeros((*seen.shape, 3 * WIDTH + CHAINS), np.float32)
            slope[:, WINDOW - SCORED :, :WIDTH] = to_scores @ k
            slope[..., WIDTH : 2 * WIDTH] = to_scores.transpose(0, 2, 1) @ q
            slope[..., 2 * WIDTH : 3 * WIDTH] = scores.transpose(0, 2, 1) @ to_context
            slope[:, WINDOW - SCORED :, 3 * WIDTH :] = error
            slopes = {"out": context.reshape(-1, WIDTH).T @ error.reshape(-1, CHAINS), "bias": error.sum((0, 1))}
            slopes["near"] = np.bincount(np.maximum(away, 0).ravel(), (to_scores.sum(0) * (away >= 0)).ravel(), WINDOW)
            share = sums(slope.reshape(seen.size, -1), order, begins)
            sizes = np.diff(np.append(picked.starts, len(picked.steps)))
            spread, symbols = np.repeat(np.ascontiguousarray(share.T, float) / sizes, sizes, 1), picked.steps // SYMBOLS
            slopes["tokens"] = np.stack([np.bincount(symbols, column, SYMBOLS) for column in spread], 1)
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                self.weights[name] -= (0.02 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)
        return turn

    def by_chain(self, spelled: Spelling) -> tuple[np.ndarray, np.ndarray]:
        """Each word's log probability in each chain, and the chains' shares in the word, which add up to one."""
        likely = spelled.total(self.chains).astype(np.float64)
        share = np.exp(likely - likely.max(1, keepdims=True))
        return likely, share / share.sum(1, keepdims=True)

    def log_probabilities(self, spelled: Spelling, likely: np.ndarray, before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability, given the words' log probabilities in each chain.

        ``before`` and ``after`` hold, text after text, the place in ``spelled`` of the last token and of the token to score;
        a text's first token follows the text's start.  Each token is scored in one window, in which ``WINDOW - SCORED`` or
        more stand before it unless the text begins there."""
        tokens, highest = spelled.mean(self.weights["tokens"]), likely.max(1)
        likely = np.exp(likely - highest[:, None]).astype(np.float32)
        first, begin, end = windows(lengths)
        out = np.empty(len(after))
        for i in range(0, len(first), BATCH):
            batch = slice(i, i + BATCH)
            rows = tokens[seen_before(before, first[batch], begin[batch])]
            mix = self._attend(rows, first[batch], begin[batch])[0]
            places = first[batch][:, None] + np.arange(SCORED)
            inside = places < end[batch][:, None]
            places, mix = places[inside], mix[inside]
            word = after[places]
            out[places] = np.log(np.einsum("tc,tc->t", mix, likely[word]) + np.float32(1e-30)) + highest[word]
        return out
