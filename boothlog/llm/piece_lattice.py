"""Segmentation lattice for a batch of texts over a SentencePiece vocabulary.

Texts are split into *words* at boundaries that no piece can span. A text's lattice is therefore the
concatenation of its word lattices, and each distinct word in a batch is processed only once.
"""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from boothlog.llm.arrays import from_byte_buffers, offsets_from_lengths, to_byte_buffers

SPACE_MARKER = "▁"


class Vocabulary:
    """A byte-fallback SentencePiece vocabulary, stored as a UTF-8 byte trie with log weights.

    Unigram scores are already log probabilities. BPE models only have merge ranks, which are
    converted using Zipf's law. Both are scaled by ``alpha``; lower values give more varied samples.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        sp = SentencePieceProcessor(model_proto=model)
        ids = list(range(sp.get_piece_size()))
        self.byte_ids = np.array(
            sp.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(sp.is_byte(self.byte_ids.tolist())):
            raise ValueError("a lossless encoding needs a model with byte fallback")
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if is_text else b""
            for piece, is_text in zip(sp.id_to_piece(ids), is_normal)
        ]
        self._build_trie(surfaces)
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.prefix = " " if sp.normalize("a").startswith(SPACE_MARKER) else ""

        scores = np.array(sp.get_score(ids))
        if (scores == np.round(scores)).all():
            weights = 1 / np.maximum(np.cumsum(is_normal), 1)
            scores = np.log(weights / weights[is_normal].sum())
        self.log_weights = alpha * np.where(is_normal, scores, scores.min())

    def _build_trie(self, surfaces: list[bytes]) -> None:
        """Build the trie and record which byte pairs occur within a piece.

        State 0 is the dead state and state 1 is the root.
        """
        states = {b"": 1}
        self.joinable = np.zeros((256, 256), bool)
        for surface in surfaces:
            for end in range(1, len(surface) + 1):
                states.setdefault(surface[:end], len(states) + 1)
        self.transitions = np.zeros(
            (len(states) + 1, 256), np.min_scalar_type(len(states))
        )
        for prefix, state in states.items():
            if prefix:
                self.transitions[states[prefix[:-1]], prefix[-1]] = state
            if len(prefix) > 1:
                self.joinable[prefix[-2], prefix[-1]] = True
        self.piece_of_state = np.full(len(states) + 1, -1, np.int32)
        self.is_character = np.array(
            [len(surface.decode()) == 1 for surface in surfaces]
        )
        for piece_id, surface in enumerate(surfaces):
            if surface:
                self.piece_of_state[states[surface]] = piece_id


class Lattice:
    """A DAG whose nodes are byte positions in the distinct words and whose edges are pieces.

    ``END`` is the terminal node shared by all words. The outgoing edges of node ``n`` are
    ``first_edge[n] .. first_edge[n + 1]``. Each has a ``piece``, a ``target`` and a log transition
    probability, ``log_chance``, which accounts for the total weight of all its continuations.
    """

    END = 0

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._cut = is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        self.word_starts = np.flatnonzero(is_boundary)
        self.word_bounds = np.searchsorted(self.word_starts, offsets)
        words = from_byte_buffers(data, self.word_starts).dictionary_encode()
        word_bytes, word_offsets = to_byte_buffers(words.dictionary)

        # Number nodes by the bytes remaining in their word, so targets precede sources.
        remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(word_bytes)
        )
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_ids = np.zeros(len(word_bytes) + 1, np.int32)
        node_ids[positions] = np.arange(1, len(word_bytes) + 1)
        self.first_node = node_ids[word_offsets[:-1]][words.indices.to_numpy()]
        # No edge targets a word's first byte, so that offset can now mark the previous word's end.
        node_ids[word_offsets] = self.END
        level_offsets = np.cumsum(np.bincount(remaining, minlength=1)) + 1
        self._find_edges(vocabulary, word_bytes, positions, level_offsets, node_ids)
        self._weigh_edges(vocabulary, level_offsets)

    def _find_edges(
        self,
        vocabulary: Vocabulary,
        word_bytes: np.ndarray,
        positions: np.ndarray,
        level_offsets: np.ndarray,
        node_ids: np.ndarray,
    ) -> None:
        """Traverse the trie from all positions at once. Unknown characters use byte fallback."""
        matches = []
        is_known = np.zeros(len(positions), bool)
        active, states, length = (
            np.arange(len(positions)),
            np.ones(len(positions), np.uint8),
            0,
        )
        starts = positions
        while len(active):
            flat_indices = states.astype(np.intp) << 8 | word_bytes[length:].take(
                starts
            )
            states, length = vocabulary.transitions.take(flat_indices), length + 1
            pieces = vocabulary.piece_of_state.take(states)
            matched = np.flatnonzero(pieces >= 0)
            sources = active.take(matched)
            pieces = pieces.take(matched)
            is_known[sources[vocabulary.is_character.take(pieces)]] = True
            matches.append((sources, pieces, length))
            first_longer = active.searchsorted(level_offsets[length] - 1)
            extendable = first_longer + np.flatnonzero(states[first_longer:] != 0)
            active, states, starts = (
                arr.take(extendable) for arr in (active, states, starts)
            )
        unknown = np.flatnonzero(~is_known)
        matches.insert(
            0, (unknown, vocabulary.byte_ids[word_bytes[positions[unknown]]], 1)
        )

        out_degrees = np.zeros(len(positions) + 1, np.int32)
        for sources, _, _ in matches:
            out_degrees[1:][sources] += 1
        self.first_edge = offsets_from_lengths(out_degrees)
        self.piece, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge[1:-1].copy()
        for sources, pieces, length in reversed(matches):
            edges = write_offsets[sources]
            write_offsets[sources] = edges + 1
            self.piece[edges] = pieces
            self.target[edges] = node_ids[length:].take(positions.take(sources))

    def _weigh_edges(self, vocabulary: Vocabulary, level_offsets: np.ndarray) -> None:
        """Compute transition probabilities by summing path weights backward from each word end."""
        log_totals = np.zeros(len(self.first_edge) - 1)
        self.log_chance = vocabulary.log_weights.take(self.piece)
        for low, high in zip(level_offsets[:-1], level_offsets[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            starts = self.first_edge[low:high] - edges.start
            out_degrees = np.diff(self.first_edge[low : high + 1])
            scores = self.log_chance[edges] + log_totals.take(self.target[edges])
            max_scores = np.maximum.reduceat(scores, starts)
            sums = np.add.reduceat(
                np.exp(scores - np.repeat(max_scores, out_degrees)), starts
            )
            log_totals[low:high] = max_scores + np.log(sums)
            self.log_chance[edges] = scores - np.repeat(
                log_totals[low:high], out_degrees
            )
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance = np.exp(self.log_chance, dtype=np.float32)
        self._chance[self.first_edge[2:] - 1] = np.inf

    def walk(self, uniforms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every word in the batch, given one uniform draw per byte.

        Returns the concatenated edges of all paths and the offsets of each word's edges.
        """
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        slots = self.word_starts[:-1]
        nodes = self.first_node
        while len(slots):
            edges = self.first_edge.take(nodes)
            residuals = uniforms.take(slots) - self._chance.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals.take(pending)
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                residuals -= self._chance.take(next_edges)
                still_pending = np.flatnonzero(residuals >= 0)
                pending = pending.take(still_pending)
                residuals = residuals.take(still_pending)
            sampled_edges[slots] = edges
            nodes = self.target.take(edges)
            unfinished = np.flatnonzero(nodes != self.END)
            slots = slots.take(unfinished) + 1
            nodes = nodes.take(unfinished)
        filled = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges.take(filled), np.append(
            np.flatnonzero(self._cut.take(filled)), len(filled)
        )
