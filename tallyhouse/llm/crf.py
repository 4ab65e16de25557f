"""A linear-chain conditional random field over word shapes, in numpy.

A word's features are its own shape and those of its two neighbours.  Sequences
are padded and handled many at a time, one step per word position.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPES = 4096
#: How much a shape that was never seen in fitting counts towards label 0.
UNSEEN = 5.0
#: Words that are decoded at a time, padding included; a longer line is decoded by itself.
BATCH_WORDS = 1 << 16
_CLASSES = bytes(
    48 if 48 <= b <= 57 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)
)
#: Punctuation that does not belong to a value when it stands at its ends.
EDGES = ".,;:!?\"'<>"
_LETTERS = re.compile(rb"[Aa]+")
_DIGITS = re.compile(rb"0+")


class Weights(NamedTuple):
    shapes: np.ndarray  # (previous, own, next), shape, label
    moves: np.ndarray  # label, next label


def _digits(run: re.Match) -> bytes:
    """A run of digits by its length, as far as that matters."""
    length = run.end() - run.start()
    return b"3" if length < 4 else b"4" if length == 4 else b"6" if length < 7 else b"9" if length < 12 else b"12"


def shape(word: str) -> int:
    """The number of a word's shape: runs of letters and of digits count as one, digits with a class of length."""
    classes = _LETTERS.sub(b"a", word.encode("utf-8", "surrogatepass").translate(_CLASSES))
    return 1 + zlib.crc32(_DIGITS.sub(b"0" if b"a" in classes else _digits, classes)) % (SHAPES - 1)


class Shapes(dict):
    """The shapes of words, each worked out once."""

    def __missing__(self, word: str) -> int:
        self[word] = number = shape(word)
        return number


def _padded(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Shape numbers with one 0 before and after each sequence, and which places hold words."""
    width = max(map(len, sequences))
    ids = np.zeros((len(sequences), width + 2), np.int64)
    for row, sequence in zip(ids, sequences):
        row[1 : 1 + len(sequence)] = sequence
    return ids, ids[:, 1:-1] > 0


def _scores(weights: Weights, ids: np.ndarray) -> np.ndarray:
    return weights.shapes[0, ids[:, :-2]] + weights.shapes[1, ids[:, 1:-1]] + weights.shapes[2, ids[:, 2:]]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(weights: Weights, ids: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> Weights:
    """Observed minus expected feature counts, by the forward-backward algorithm."""
    scores = _scores(weights, ids)
    count, width, kinds = scores.shape
    forward, backward = scores.copy(), np.zeros_like(scores)
    for at in range(1, width):
        step = _log_sum(forward[:, at - 1, :, None] + weights.moves, 1) + scores[:, at]
        forward[:, at] = np.where(filled[:, at, None], step, forward[:, at - 1])
    for at in range(width - 2, -1, -1):
        step = _log_sum(weights.moves + (scores[:, at + 1] + backward[:, at + 1])[:, None, :], 2)
        backward[:, at] = np.where(filled[:, at + 1, None], step, 0)
    total = _log_sum(forward[:, -1], 1)[:, None, None]
    observed = np.eye(kinds)[labels]
    surplus = (observed - np.exp(forward + backward - total)) * filled[..., None]
    shapes = np.zeros_like(weights.shapes)
    for side, part in enumerate((ids[:, :-2], ids[:, 1:-1], ids[:, 2:])):
        np.add.at(shapes[side], part, surplus)
    moves = np.zeros_like(weights.moves)
    for at in range(1, width):
        both = forward[:, at - 1, :, None] + weights.moves + (scores[:, at] + backward[:, at])[:, None, :]
        expected = np.exp(both - total)
        moves += ((observed[:, at - 1, :, None] * observed[:, at, None, :] - expected) * filled[:, at, None, None]).sum(axis=0)
    return Weights(shapes, moves)


def fit(lines: list[str], labels: list[list[int]], kinds: int, rounds: int = 8, rate: float = 0.2) -> Weights:
    """Maximise the labels' likelihood by AdaGrad over small batches, with a light pull towards 0."""
    weights = Weights(np.zeros((3, SHAPES, kinds)), np.zeros((kinds, kinds)))
    squares = Weights(*(np.full_like(part, 1e-6) for part in weights))
    sequences = [[shape(word) for word in WORD.findall(line)] for line in lines]
    order = sorted((at for at in range(len(lines)) if sequences[at]), key=lambda at: len(sequences[at]))
    chunks = [order[at : at + 64] for at in range(0, len(order), 64)]
    shuffled = np.random.default_rng(7)
    for _ in range(rounds):
        for pick in shuffled.permutation(len(chunks)):
            ids, filled = _padded([sequences[at] for at in chunks[pick]])
            gold = np.zeros(filled.shape, np.int64)
            for row, at in zip(gold, chunks[pick]):
                row[: len(labels[at])] = labels[at]
            for part, square, gradient in zip(weights, squares, _gradient(weights, ids, filled, gold)):
                gradient -= 1e-3 * part
                square += gradient**2
                part += rate * gradient / np.sqrt(square)
    never_seen = ~weights.shapes[1].any(axis=1)
    weights.shapes[1, never_seen, 0] = UNSEEN
    return Weights(*(part.astype(np.float32) for part in weights))


def _decode(weights: Weights, sequences: list[list[int]]) -> np.ndarray:
    """The most likely labels of each sequence, by the Viterbi algorithm."""
    ids, filled = _padded(sequences)
    scores = _scores(weights, ids)
    best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
    same = np.arange(scores.shape[2])
    for at in range(1, scores.shape[1]):
        steps = best[:, :, None] + weights.moves
        on = filled[:, at, None]
        came[:, at] = np.where(on, steps.argmax(axis=1), same)
        best = np.where(on, steps.max(axis=1) + scores[:, at], best)
    labels = np.zeros(filled.shape, np.int8)
    labels[:, -1] = best.argmax(axis=1)
    rows = np.arange(len(labels))
    for at in range(scores.shape[1] - 1, 0, -1):
        labels[:, at - 1] = came[rows, at, labels[:, at]]
    return labels


def _batches(sequences: list[list[int]]) -> Iterator[list[int]]:
    """The places of all filled sequences, in groups of like length that stay small when padded."""
    chosen: list[int] = []
    for at in sorted((at for at, sequence in enumerate(sequences) if sequence), key=lambda at: len(sequences[at])):
        if chosen and (len(chosen) + 1) * len(sequences[at]) > BATCH_WORDS:
            yield chosen
            chosen = []
        chosen.append(at)
    if chosen:
        yield chosen


def tag(lines: list[str], weights: Weights) -> list[list[tuple[int, int, int]]]:
    """(label, start, end) of each line's runs of equally labelled words, without punctuation at the ends."""
    shape_of = Shapes().__getitem__
    sequences = [list(map(shape_of, WORD.findall(line))) for line in lines]
    found: list[list[tuple[int, int, int]]] = [[] for _ in lines]
    for chosen in _batches(sequences):
        decoded = _decode(weights, [sequences[at] for at in chosen])
        for row in np.flatnonzero(decoded.any(axis=1)):
            at, labels = chosen[row], decoded[row]
            words = [word.span() for word in WORD.finditer(lines[at])]
            marked = np.flatnonzero(labels[: len(words)])
            for run in np.split(marked, np.flatnonzero((np.diff(marked) > 1) | (np.diff(labels[marked]) != 0)) + 1):
                if len(run):
                    start, end = words[run[0]][0], words[run[-1]][1]
                    text = lines[at][start:end]
                    start += len(text) - len(text.lstrip(EDGES))
                    end -= len(text) - len(text.rstrip(EDGES))
                    if start < end:
                        found[at].append((int(labels[run[0]]), start, end))
    return found
