"""Construction of and sampling from the SentencePiece segmentation lattice.

A segmentation is sampled with probability proportional to the product of its piece probabilities raised to ``alpha``
(Kudo, "Subword Regularization", 2018). All operations work on UTF-8 bytes.

Texts are split into words at boundaries that no piece spans, which does not change the lattice. Words are processed in
vectorized batches. A word longer than ``LOCKSTEP_BYTES`` would stall its batch, so it takes an equivalent scalar path.
"""

import itertools
import math
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallydock.llm.arrays import (
    GOLDEN_GAMMA,
    split_distinct_chunks,
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)

LOCKSTEP_BYTES = 4096

_NO_PIECE = -1
_SPACE = ord(" ")


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or Zipf log probabilities for a BPE model, which only has integer ranks."""
    if (scores != np.round(scores)).any():
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


def _uniform_draws(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each random stream's deterministic uniform draw for the piece ending at the given position."""
    return (mix64(streams + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11) / 2.0**53


def _build_automaton(
    pieces: dict[bytes, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an Aho-Corasick automaton: transitions, longest match per state, and next shorter match per piece."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)},
        key=len,
    )
    state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
    transitions = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
    longest_match = np.full(len(prefixes), _NO_PIECE)
    suffix_links = np.full(vocab_size, _NO_PIECE)
    for _, level in itertools.groupby(prefixes[1:], len):
        edges = [
            (
                state_ids[text],
                state_ids[text[:-1]],
                text[-1],
                pieces.get(text, _NO_PIECE),
            )
            for text in level
        ]
        states, parents, last_bytes, piece_ids = np.array(edges).T
        failure_links = transitions[parents, last_bytes]
        transitions[parents, last_bytes] = states
        transitions[states] = transitions[failure_links]
        is_piece = piece_ids != _NO_PIECE
        longest_match[states] = np.where(
            is_piece, piece_ids, longest_match[failure_links]
        )
        suffix_links[piece_ids[is_piece]] = longest_match[failure_links[is_piece]]
    return transitions, longest_match, suffix_links


class PieceLattice:
    """Samples and decodes segmentations for one model. Out-of-vocabulary characters use byte fallback."""

    def __init__(self, model: bytes, alpha: float):
        processor = SentencePieceProcessor(model_proto=model)
        vocab_size = processor.get_piece_size()
        vocab = [b""] * vocab_size
        pieces = {}
        byte_pieces = {}
        for i, token in enumerate(processor.id_to_piece(list(range(vocab_size)))):
            if processor.is_byte(i):
                vocab[i] = bytes.fromhex(token[3:5])
                byte_pieces[vocab[i]] = i
            elif not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_unused(i)
            ):
                vocab[i] = token.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
                pieces[vocab[i]] = i
        if len(byte_pieces) < 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        self.spellings = pa.array(vocab, pa.large_binary())
        self.weights = np.zeros(vocab_size)
        normal_ids = list(pieces.values())
        self.weights[normal_ids] = alpha * _log_probabilities(
            np.array([processor.get_score(i) for i in normal_ids])
        )
        self._adds_space = vocab[processor.encode("a")[0]].startswith(b" ")
        self._lengths = np.array([len(piece_bytes) for piece_bytes in vocab])
        self._byte_pieces = np.array(
            [byte_pieces[bytes([value])] for value in range(256)]
        )
        self._moves, self._longest, self._shorter = _build_automaton(pieces, vocab_size)
        self._never_joined = np.ones((256, 256), bool)
        for pair in {pair for piece in pieces for pair in itertools.pairwise(piece)}:
            self._never_joined[pair] = False

    def _filter_forward(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing path weights into one lattice node per byte boundary of each word.

        Returns the sums in log space, the longest piece ending at each node, and each word's last node. Nodes of words
        longer than ``LOCKSTEP_BYTES`` are not populated.
        """
        content, offsets = from_binary(words)
        first_nodes = offsets + np.arange(len(offsets))
        log_sums = np.zeros(first_nodes[-1])
        longest_match = np.full(first_nodes[-1], _NO_PIECE)
        lengths = np.diff(offsets)
        lengths[lengths > LOCKSTEP_BYTES] = 0
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        start_nodes = first_nodes[longest_first]
        states = np.zeros(len(words), int)
        for step, n_active in enumerate(
            len(words) - np.bincount(lengths).cumsum()[:-1]
        ):
            input_bytes = content[starts[:n_active] + step]
            nodes = start_nodes[:n_active] + step + 1
            states = self._moves[states[:n_active], input_bytes]
            pieces = self._longest[states]
            longest_match[nodes] = pieces = np.where(
                pieces == _NO_PIECE, self._byte_pieces[input_bytes], pieces
            )
            log_sums[nodes] = (
                log_sums[nodes - self._lengths[pieces]] + self.weights[pieces]
            )
            while len(remaining := np.flatnonzero(self._shorter[pieces] != _NO_PIECE)):
                nodes = nodes[remaining]
                pieces = self._shorter[pieces[remaining]]
                path_scores = (
                    log_sums[nodes - self._lengths[pieces]] + self.weights[pieces]
                )
                log_sums[nodes] = np.logaddexp(log_sums[nodes], path_scores)
        return log_sums, longest_match, first_nodes[1:] - 1

    def _choose(
        self,
        log_sums: np.ndarray,
        nodes: np.ndarray,
        pieces: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Pick an incoming piece for each node by inverse CDF sampling, from the longest piece to the shortest."""
        sampled = pieces.copy()
        pending = np.arange(len(nodes))
        while len(pending):
            draws = draws - np.exp(
                log_sums[nodes - self._lengths[pieces]]
                + self.weights[pieces]
                - log_sums[nodes]
            )
            pieces = self._shorter[pieces]
            remaining = np.flatnonzero((draws >= 0) & (pieces != _NO_PIECE))
            pending = pending[remaining]
            nodes = nodes[remaining]
            pieces = pieces[remaining]
            draws = draws[remaining]
            sampled[pending] = pieces
        return sampled

    def _read(self, state: int, byte: int) -> tuple[int, list[tuple[int, int, float]]]:
        """Consume one byte and return the next state and each matching piece's (id, length, weight), longest first."""
        state, arcs = self._moves.item(state, byte), []
        piece = (
            self._byte_pieces.item(byte)
            if self._longest[state] == _NO_PIECE
            else self._longest.item(state)
        )
        while piece != _NO_PIECE:
            arcs.append((piece, self._lengths.item(piece), self.weights.item(piece)))
            piece = self._shorter.item(piece)
        return state, arcs

    def _sample_alone(self, word: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Run scalar forward and backward passes on one word. Return the sampled piece ending at each byte, if any."""
        advance = cache(self._read)
        state = 0
        incoming_arcs = [[]]
        log_sums = array("d", [0])
        for node, byte in enumerate(word.tobytes(), 1):
            state, arcs = advance(state, byte)
            path_scores = [
                log_sums[node - length] + weight for _, length, weight in arcs
            ]
            max_score = max(path_scores)
            log_sums.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in path_scores]))
            )
            incoming_arcs.append(arcs)
        sampled, node = np.full(len(word), _NO_PIECE, np.int32), len(word)
        while node:
            draw = draws.item(node - 1)
            for piece, length, weight in incoming_arcs[node]:
                draw -= math.exp(log_sums[node - length] + weight - log_sums[node])
                if draw < 0:
                    break
            sampled[node - 1] = piece
            node -= length
        return sampled

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text as a ragged array of ids. Each depends only on its text and seed."""
        content, offsets = from_binary(texts)
        if self._adds_space:
            nonempty = np.diff(offsets) > 0
            content = np.insert(content, offsets[:-1][nonempty], _SPACE)
            offsets = offsets + lengths_to_offsets(nonempty)
        words, word_ids, row_offsets = split_distinct_chunks(
            content, offsets, self._never_joined[content[:-1], content[1:]]
        )
        log_sums, longest_match, last_nodes = self._filter_forward(words)
        lengths = np.diff(last_nodes, prepend=-1)[word_ids] - 1
        nodes = last_nodes[word_ids]
        ends = np.cumsum(lengths)
        streams = (mix64(seeds) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA)[
            offsets_to_row_indices(row_offsets)
        ]
        piece_by_end = np.full(len(content) + 1, _NO_PIECE, np.int32)
        for i in np.flatnonzero(lengths > LOCKSTEP_BYTES):
            positions = np.arange(ends[i] - lengths[i], ends[i])
            piece_by_end[positions + 1] = self._sample_alone(
                content[positions], _uniform_draws(streams[i], positions + 1)
            )
        active = np.flatnonzero(lengths <= LOCKSTEP_BYTES)
        while len(active):
            nodes = nodes[active]
            ends = ends[active]
            streams = streams[active]
            piece_by_end[ends] = pieces = self._choose(
                log_sums, nodes, longest_match[nodes], _uniform_draws(streams, ends)
            )
            piece_lengths = self._lengths[pieces]
            nodes = nodes - piece_lengths
            ends = ends - piece_lengths
            active = np.flatnonzero(longest_match[nodes] != _NO_PIECE)
        piece_ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        return piece_by_end[piece_ends], np.searchsorted(piece_ends, offsets, "right")

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode rows of ids into a ragged array of bytes. Control ids produce no output."""
        content, piece_offsets = from_binary(self.spellings.take(ids))
        offsets = piece_offsets[offsets]
        has_prefix_space = (np.diff(offsets) > 0) & self._adds_space
        has_prefix_space[has_prefix_space] = (
            content[offsets[:-1][has_prefix_space]] == _SPACE
        )
        return np.delete(
            content, offsets[:-1][has_prefix_space]
        ), offsets - lengths_to_offsets(has_prefix_space)
